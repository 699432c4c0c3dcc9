"""Rank what sets the documents of a source apart from others in their language.

Every source of a language has a share of each term, smoothed so that none is zero, and
sources differ by the sum of the gaps between their shares. Per source, the terms it
uses far more than its language does are listed too.

Shares follow from two counts, so terms with the same count in the source and in the
language form a cell, and a gap is worked out once per cell. Cells with equal gaps are
merged and ranked, largest gap first, until they hold enough terms. Only those cells are
expanded into terms again.

Shares are whole numbers, billionths rounded down plus one, and exact for texts of up to
9e15 words in all.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .cluster import prepare, scratch_folder
from .words import mix, split_words, text_chunks

LEAST_DOCS, TOP_TERMS, SMOOTHING = 30, 50, 5
CHUNK_BYTES = 1 << 22
VALUES_AT_ONCE = 1 << 20

_BYTES = np.arange(256)
# Bytes of terms: ASCII letters and whatever lies beyond ASCII.
TERM = np.array([b >= 128 or chr(b).isalpha() for b in _BYTES])
_LOWER = np.where((_BYTES >= ord("A")) & (_BYTES <= ord("Z")), _BYTES + 32, _BYTES).astype(np.uint8)


def _slices(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.Array:
    """The texts from each start to its end."""
    ends = np.r_[0, np.cumsum(end - start)]
    at = np.repeat(start - ends[:-1], end - start) + np.arange(ends[-1])
    return pa.StringArray.from_buffers(len(start), pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(data[at]))


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each term occurs, and in how many documents, per language and source of a
    chunk of texts. Each language and source also gets a row without a term."""
    for batch in batches:
        langs, sources = (batch.column(k).dictionary_encode() for k in (0, 1))
        group = langs.indices.to_numpy().astype(np.int64) * max(1, len(sources.dictionary)) + sources.indices.to_numpy()
        for row, offsets, data in text_chunks(batch.column(2), CHUNK_BYTES):
            words = split_words(offsets, data, TERM)
            text = words.text_of()
            _, at, n = np.unique(mix(words.hash + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)),
                                 return_index=True, return_counts=True)
            of = group[row + text[at]]
            order = np.lexsort((words.hash[at], of))
            at, n, of = at[order], n[order], of[order]
            begins = np.flatnonzero(np.r_[True, (of[1:] != of[:-1]) | (words.hash[at[1:]] != words.hash[at[:-1]])][:len(at)])
            one = at[begins]
            occurring, rows = np.unique(group[row:row + len(offsets) - 1], return_index=True)
            from_row = pa.array(np.r_[row + text[one], row + rows])
            zeros = np.zeros(len(occurring), np.int64)
            count = np.add.reduceat(n, begins) if len(begins) else n
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(from_row), batch.column(1).take(from_row),
                 pa.concat_arrays([_slices(_LOWER[data], words.start[one], words.end[one]), pa.nulls(len(occurring), pa.string())]),
                 pa.array(np.r_[count, zeros]), pa.array(np.r_[np.diff(np.r_[begins, len(at)]), zeros])],
                ["lang", "source", "term", "count", "docs"])


def share(count: Column, total: Column) -> Column:
    """1 + floor(1e9 * (count + smoothing) / total) for a part of ``total``. The division
    goes in three steps of a thousand, so no product exceeds a long."""
    whole, rest = F.lit(0).cast("long"), count + F.lit(SMOOTHING)
    for _ in range(3):
        scaled = rest * F.lit(1000)
        whole = whole * F.lit(1000) + F.call_function("div", scaled, total)
        rest = F.pmod(scaled, total)
    return whole + 1


def _sum_gaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per language, the gaps between the shares of each two sources, summed over this
    task's terms. A term lists the shares of the sources that use it, and ``absent`` those
    of sources that don't."""
    sums = defaultdict(lambda: 0)
    for batch in batches:
        lang = batch.column(0).dictionary_encode()
        for k, name in enumerate(lang.dictionary.to_pylist()):
            rows = np.flatnonzero(lang.indices.to_numpy() == k)
            absent = batch.column(2)[int(rows[0])].values.to_numpy()
            step = max(1, VALUES_AT_ONCE // len(absent))
            for block in (rows[i:i + step] for i in range(0, len(rows), step)):
                used = batch.column(1).take(pa.array(block))
                shares = np.tile(absent, (len(block), 1))
                row = np.repeat(np.arange(len(block)), np.diff(used.offsets.to_numpy()))
                shares[row, used.flatten().field("no").to_numpy()] = used.flatten().field("share").to_numpy()
                sums[name] = sums[name] + np.stack([np.abs(shares - shares[:, [a]]).sum(0) for a in range(len(absent))])
    for name, gaps in sums.items():
        a, b = np.indices(gaps.shape)
        yield pa.RecordBatch.from_arrays(
            [pa.array([name] * gaps.size, pa.string()), pa.array(a.ravel().astype(np.int32)), pa.array(b.ravel().astype(np.int32)),
             pa.array(gaps.ravel())], ["lang", "no", "other", "value"])


def _ranked(rows: DataFrame) -> DataFrame:
    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return rows.withColumn("rank", F.row_number().over(by_value))


def _source_gaps(kept: DataFrame, groups: DataFrame) -> DataFrame:
    """Each source against every other of its language."""
    absent = groups.where("terms > 0").groupBy("lang").agg(F.sort_array(F.collect_list(
        F.struct("no", share(F.lit(0), F.col("total")).alias("share")))).alias("all"))
    used = (kept.join(groups, ["lang", "source"]).groupBy("lang", "term")
            .agg(F.collect_list(F.struct("no", share(F.col("count"), F.col("total")).alias("share"))).alias("used")))
    gaps = (used.join(absent, "lang").select("lang", "used", F.col("all.share").alias("absent"))
            .mapInArrow(_sum_gaps, "lang string, no int, other int, value long")
            .groupBy("lang", "no", "other").agg(F.sum("value").alias("value")))
    others = groups.select("lang", F.col("source").alias("item"), F.col("no").alias("other"))
    pairs = groups.select("lang", "source", "no").join(others, "lang").where("no <> other")
    return _ranked(pairs.join(gaps, ["lang", "no", "other"], "left").select(
        "lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value")))


def _telling_terms(kept: DataFrame, groups: DataFrame, top: int) -> DataFrame:
    """The ``top`` terms that each source uses most above its language's share."""
    group, cell = ["lang", "source"], ["lang", "source", "count", "lang_count"]
    gap = share(F.col("count"), F.col("total")) - share(F.col("lang_count"), F.col("lang_total"))
    cells = (kept.groupBy(*cell).agg(F.count(F.lit(1)).alias("size")).join(groups, group)
             .withColumn("value", gap).where("value > 0").select(*cell, "size", "value"))
    by_value = Window.partitionBy(*group).orderBy(F.desc("value"))
    # No more values than terms are needed, so tasks pass on that many per source.
    values = cells.groupBy(*group, "value").agg(F.sum("size").alias("size")).withColumn(
        "turn", F.row_number().over(by_value)).where(F.col("turn") <= top)
    before = F.coalesce(F.sum("size").over(by_value.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    needed = values.withColumn("before", before).where(F.col("before") < top).select(*group, "value")
    terms = kept.join(cells.join(needed, [*group, "value"]).select(*cell, "value"), cell)
    return _ranked(terms.select(*group, F.lit("term").alias("part"), F.col("term").alias("item"), "value")).where(F.col("rank") <= top)


def audit_sources(docs: DataFrame, least_docs: int = LEAST_DOCS, top: int = TOP_TERMS, text_col: str = "text",
                  lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """How the sources of each language differ, and by which terms.

    Terms are runs of ASCII letters and characters beyond ASCII, without ASCII case; those in
    at least ``least_docs`` documents of a language count for it. Returns (lang, source, part,
    item, value, rank). Rows of part ``pair`` hold every other source of the language and the
    summed gaps between their shares, in billionths; those of ``term`` the ``top`` terms whose
    share in the source exceeds that in the language, and by how much. Larger values come
    first, equal ones in UTF-8 order. A source without such terms still has its pairs, with
    value 0 if its language has none at all. Null texts, languages and sources count as
    empty strings, repeated rows as documents of their own, and other columns are ignored. An
    empty table gives an empty one. A language's sources must be few enough for a task to hold
    a number for each two of them, as the result does.
    """
    spark = docs.sparkSession
    prepare(spark)
    folder = scratch_folder(spark, "terms")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    texts = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name)
                          for c, name in ((lang_col, "lang"), (source_col, "source"), (text_col, "text"))])
    counted = stored(texts.mapInArrow(_count_terms, "lang string, source string, term string, count long, docs long")
                     .groupBy("lang", "source", "term").agg(F.sum("count").alias("count"), F.sum("docs").alias("docs")), "counted")
    vocabulary = (counted.where("term is not null").groupBy("lang", "term")
                  .agg(F.sum("count").alias("lang_count"), F.sum("docs").alias("docs"))
                  .where(F.col("docs") >= least_docs).drop("docs"))
    kept = stored(counted.drop("docs").join(vocabulary, ["lang", "term"]), "kept")
    # One row per source from here on.
    sizes = kept.groupBy("lang", "source").agg(F.sum("count").alias("size"))
    langs = kept.groupBy("lang", "term").agg(F.first("lang_count").alias("n")).groupBy("lang").agg(
        F.count(F.lit(1)).alias("terms"), F.sum("n").alias("lang_size"))
    added = F.lit(SMOOTHING) * F.col("terms")
    groups = stored(counted.where("term is null").select("lang", "source").join(sizes, ["lang", "source"], "left").join(langs, "lang", "left")
                    .na.fill(0).select("lang", "source", "terms", (F.col("size") + added).alias("total"), (F.col("lang_size") + added).alias("lang_total"),
                                       (F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1).alias("no")), "sources")
    return _source_gaps(kept, groups).unionByName(_telling_terms(kept, groups, top))
