"""The operators applied to the tables of a data folder, with digests for results
that would otherwise repeat whole texts."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import (decontamination, divergence, exact_dedup, jaccard, language, line_dedup, mixing, packing, repeats, sharding,
               toxicity, warc)
from .cluster import prepare, scratch_folder

N_SHARDS = 256


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _held_out(id_col: str = "doc_id") -> F.Column:
    """A quarter of the documents, never learned from."""
    return F.pmod(F.crc32(F.col(id_col).cast("string").cast("binary")), F.lit(4)) == 2


def recurring_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the 400-byte strings that recur in the corpus."""
    return repeats.drop_recurring_strings(_table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document by a model learned from the others."""
    docs = _table(spark, folder, "documents")
    model = language.train(docs.where(~_held_out()))
    return language.predict_language(docs.select("doc_id", "text", _held_out().alias("held_out")), model).drop("text")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold passages of benchmark items."""
    found = decontamination.find_contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix by source weights takes."""
    return mixing.mix_sources(_table(spark, folder, "documents"))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document by its nearest labelled examples."""
    docs = _table(spark, folder, "documents")
    index = toxicity.train(docs, _table(spark, folder, "labels").where(~_held_out()))
    return toxicity.score_toxicity(docs, index).withColumn("held_out", _held_out()).select(
        "doc_id", "held_out", "score", "predicted", "evidence")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Pages as they come back from an archive that holds each payload once."""
    prepare(spark)
    archive = scratch_folder(spark, "archive")
    warc.write_archive(_table(spark, folder, "pages"), archive)
    return warc.read_archive(spark, archive).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast("long").alias("refers_to"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates of every document."""
    return jaccard.near_duplicates(_table(spark, folder, "documents"))


def recurring_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the lines that recur across the corpus."""
    return line_dedup.drop_recurring_lines(_table(spark, folder, "documents")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def shard_placement(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return sharding.assign_shards(docs, sharding.shard_names(N_SHARDS)).select("doc_id", "slot", "shard")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which of the documents with equal texts stays."""
    return exact_dedup.exact_duplicates(_table(spark, folder, "documents"))


def run_digests(found: DataFrame) -> DataFrame:
    """Per document, its number of periodic runs, the one with the most periods, and digests
    of all runs and of the text without their repetitions."""
    longer = lambda best, r: F.when(best.isNull() | (r["length"] * best["period"] > best["length"] * r["period"]), r).otherwise(best)
    nothing = F.lit(None).cast("struct<start: long, length: long, period: long>")
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("top", F.aggregate("runs", nothing, longer)).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "top.start", "top.length", "top.period",
        F.call_function("div", F.lit(1000) * F.col("top.length"), F.col("top.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))


def source_audit(spark: SparkSession, folder: str) -> DataFrame:
    """How the sources of each language differ, and by which terms."""
    return divergence.audit_sources(_table(spark, folder, "documents"))


def packed_documents(spark: SparkSession, folder: str, tokenizer_file: str | None = None) -> DataFrame:
    """Where each piece of each document lies in the packed sequences. The tokenizer is by
    default the byte-level one in the folder that TOKENIZER_DIR names."""
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = packing.token_pieces(_table(spark, folder, "documents"), tokenizer_file)
    return packing.pack_sequences(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))
