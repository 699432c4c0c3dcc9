"""Exact deduplication of texts with a heavy-hitter split.

Texts are compared by the SHA-256 digest of their normalised form. A few
digests can hold a large share of all rows, so they are taken out before any
shuffle by digest: a Misra-Gries summary names every digest above a share
``support`` of the rows, exact counts verify those candidates, and the winners
(at most ``1 / support`` rows, whatever the corpus) are broadcast and resolved
on the map side. All other digests are grouped by an ordinary shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .cluster import prepare

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def normalised(text) -> F.Column:
    """The text with every run of white space as one space; null is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, " ")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     support: float = 0.001) -> DataFrame:
    """One row per document: which document of its group of equal texts stays.

    Returns (doc_id, keep_id, group_size, kept, text_sha256). ``keep_id`` is the
    smallest id of the group; null ids count as larger than all others. A null
    text equals an empty one. Rows that repeat the staying id with the same text
    are all marked kept, since nothing tells them apart. Other columns of
    ``docs`` are ignored, so their names can't clash; an empty table gives an
    empty result.
    """
    prepare(docs.sparkSession)
    # The texts are read once; all later steps use this narrow table.
    digests = docs.select(
        F.col(id_col).alias("doc_id"),
        F.sha2(normalised(F.col(text_col)).cast("binary"), 256).alias("digest")).checkpoint()
    groups = [F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")]

    frequent = digests.stat.freqItems(["digest"], support).select(
        F.explode("digest_freqItems").alias("digest"))
    # Candidates may be infrequent: exact counts over all rows decide.
    winners = (digests.join(F.broadcast(frequent), "digest").groupBy("digest").agg(*groups)
               .where(F.col("group_size") >= digests.count() * support).checkpoint())
    hot = digests.join(F.broadcast(winners), "digest")
    rest = digests.join(F.broadcast(winners.select("digest")), "digest", "left_anti")
    cold = rest.join(rest.groupBy("digest").agg(*groups), "digest")
    return hot.unionByName(cold).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("digest").alias("text_sha256"))


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          support: float = 0.001) -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns. Null ids stay
    only where no document with an id has the same text."""
    kept = (exact_duplicates(docs, id_col, text_col, support).where("kept")
            .select(F.col("doc_id").alias("__kept_id")).distinct())
    return docs.join(kept, F.col(id_col).eqNullSafe(F.col("__kept_id")), "left_semi")
