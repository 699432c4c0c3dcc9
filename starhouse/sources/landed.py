"""Readers for the landed feed tables.

A landing folder holds one Parquet dataset per feed:

* ``geo_documents``   (doc_id, file_path, fetched_at, body): XML documents
* ``indicator_pages`` (page_id, file_path, indicator_code, country_code,
  page_no, fetched_at, body): JSON API responses
* ``survey_lines``    (line_id, file_path, line_no, line): survey CSV lines

The folder may also keep the documents and survey lines as they stood at an earlier
time (``prior_geo_documents``, ``prior_survey_lines``). Pages are only ever added, so
their earlier state is those fetched before that time.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

GEO_DOCUMENTS = "geo_documents"
INDICATOR_PAGES = "indicator_pages"
SURVEY_LINES = "survey_lines"

# The column that names the landed file of a row.
FILE_COLUMNS = {GEO_DOCUMENTS: "doc_id", INDICATOR_PAGES: "page_id", SURVEY_LINES: "file_path"}


@dataclass(frozen=True)
class FeedState:
    """The tables that hold one state of the feeds."""
    documents: str = GEO_DOCUMENTS
    lines: str = SURVEY_LINES
    pages_before: str | None = None


CURRENT = FeedState()


def earlier_state(as_of: str) -> FeedState:
    """The feeds as they stood at ``as_of``, the time the kept earlier tables are from."""
    return FeedState(f"prior_{GEO_DOCUMENTS}", f"prior_{SURVEY_LINES}", as_of)


def feed_path(feeds_dir: str, name: str) -> str:
    return f"{feeds_dir.rstrip('/')}/{name}.parquet"


def read_feed(spark: SparkSession, feeds_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(feed_path(feeds_dir, name))


def _timestamp(name: str):
    """Landing times as session timestamps (files may store them without a
    time zone; the session time zone, UTC by default here, reads them)."""
    return F.col(name).cast("timestamp").alias(name)


def spread(df: DataFrame) -> DataFrame:
    """Spread rows over at least the cluster's default parallelism.

    Parquet splits at row-group boundaries, so a few large files of long
    documents can yield fewer input partitions than cores; parsing them is
    CPU-bound, so such inputs are redistributed round-robin first. Inputs
    that already have enough partitions are left as they are (no shuffle).
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


def geo_documents(spark: SparkSession, feeds_dir: str, state: FeedState = CURRENT) -> DataFrame:
    return spread(read_feed(spark, feeds_dir, state.documents).select(
        "doc_id", "file_path", _timestamp("fetched_at"), "body"))


def indicator_pages(spark: SparkSession, feeds_dir: str, state: FeedState = CURRENT) -> DataFrame:
    pages = read_feed(spark, feeds_dir, INDICATOR_PAGES).select(
        "page_id", "file_path", "indicator_code", "country_code", "page_no",
        _timestamp("fetched_at"), "body")
    if state.pages_before:
        pages = pages.filter(F.col("fetched_at") < F.lit(state.pages_before).cast("timestamp"))
    return spread(pages)


def survey_lines(spark: SparkSession, feeds_dir: str, state: FeedState = CURRENT) -> DataFrame:
    return spread(read_feed(spark, feeds_dir, state.lines).select(
        "line_id", "file_path", "line_no", "line"))


def file_versions(feed: str, rows: DataFrame) -> DataFrame:
    """(feed, file, version) of every landed file: the version changes with any change
    of the file's rows. Line ids are left out, as they are given anew at each landing."""
    content = [c for c in rows.columns if c != "line_id"]
    return (rows.groupBy(F.col(FILE_COLUMNS[feed]).cast("string").alias("file"))
            .agg(F.sum(F.xxhash64(*content).cast("decimal(38,0)")).alias("version"))
            .select(F.lit(feed).alias("feed"), "file", "version"))
