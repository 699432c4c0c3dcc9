"""From raw documents to a sharded training corpus.

Each stage takes (spark, docs, folder) and returns the documents that go on, with the
columns of ``docs``; the last adds the shard. ``folder`` holds the tables that a
stage needs besides the documents. ``run`` applies all stages, writing each
result as Parquet before the next one reads it.

Stages tell rows apart by their place in the files, so null or repeated ids lose or
multiply nothing, and a stage that reads its documents twice means the same rows however
the files are split among tasks. Rows that are computed on the way are stored first.
Choices between documents go by id and content, so the same ones are kept in any layout.
An empty table passes through every stage.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.llm import decontamination, jaccard, language, mixing, sharding
from starhouse.llm.cluster import prepare, scratch_folder

LEAST_LANGUAGE_SCORE = 0.5
N_SHARDS = 256


def _free_name(docs: DataFrame, name: str) -> str:
    """``name``, with underscores in front until no column of ``docs`` is called so."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name = f"_{name}"
    return name


def _numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a number for each row: that of its file, in path order, and its place there."""
    spark = docs.sparkSession
    try:
        docs.select(docs.metadataColumn("_metadata")["row_index"])
    except AnalysisException:
        path = scratch_folder(spark, "rows")
        docs.write.parquet(path)
        docs = spark.read.parquet(path)
    row, file, number = (_free_name(docs, name) for name in ("_row", "_file", "_number"))
    place = docs.metadataColumn("_metadata")
    # The driver lists these files anyway.
    files = sorted(r[0] for r in docs.select(place["file_path"]).distinct().collect())
    numbers = spark.createDataFrame([(f, k << 40) for k, f in enumerate(files)], f"{file} string, {number} long")
    rows = docs.select(*_own_columns(docs), place["file_path"].alias(file), place["row_index"].alias(row))
    return rows.join(F.broadcast(numbers), file).select(*_own_columns(docs), (F.col(number) + F.col(row)).alias(row)), row


def _precedence(row: str) -> Column:
    """The order in which documents are preferred: by id, then by content. Only rows equal
    in both are told apart by their number."""
    return F.struct("doc_id", F.xxhash64("text", "source").alias("content"), F.col(row).alias("row"))


def _own_columns(docs: DataFrame) -> list:
    return [F.col(f"`{c}`") for c in docs.columns]


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents that are clearly in one of the labelled languages. Null texts and
    texts without letters go. Without any labelled document there is nothing to learn
    from, and all go."""
    found, score = _free_name(docs, "_language"), _free_name(docs, "_score")
    scored = language.predict_language(docs, language.train(docs), lang_name=found, score_name=score)
    return scored.where((F.col(found) != language.UNKNOWN) & (F.col(score) >= LEAST_LANGUAGE_SCORE)).select(*_own_columns(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    rows, row = _numbered(docs)
    groups = jaccard.near_duplicates(rows, id_col=row).select(F.col("doc_id").alias("row"), "component_id")
    preferred = rows.select(F.col(row).alias("row"), _precedence(row).alias("place"))
    kept = (groups.join(preferred, "row").groupBy("component_id").agg(F.min("place").alias("first"))
            .select(F.col("first.row").alias(row)))
    return rows.join(kept, row, "left_semi").select(*_own_columns(docs))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents without passages of ``benchmark``."""
    rows, row = _numbered(docs)
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    kept = decontamination.find_contamination(rows, benchmark, id_col=row).where("n_hit = 0").select(F.col("doc_id").alias(row))
    return rows.join(kept, row, "left_semi").select(*_own_columns(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that sources have their target weights.
    Documents without words are never taken."""
    rows, row = _numbered(docs)
    copies = _free_name(docs, "_copies")
    sized = rows.select(_precedence(row).alias("place"), "text", "source")
    taken = mixing.mix_sources(sized, id_col="place").where("copies > 0").select(
        F.col("doc_id.row").alias(row), F.sequence(F.lit(1).cast("long"), "copies").alias(copies))
    return rows.join(taken, row).select(*_own_columns(docs), F.explode(copies).alias(copies)).drop(copies)


def assign_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents with the shard of each."""
    slot = _free_name(docs, "_slot")
    return sharding.assign_shards(docs, sharding.shard_names(N_SHARDS), slot_name=slot).drop(slot)


STAGES = [
    ("language identification", identify_language),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder."""
    prepare(spark)
    out = scratch_folder(spark, "corpus")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{out}/{k}")
        docs = spark.read.parquet(f"{out}/{k}")
    return docs
