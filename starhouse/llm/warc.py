"""A content-addressed archive of web pages.

Payload bytes are stored once per SHA-256 digest; the exact WARC header of each
page is a row of its own. A record is put together again by joining its header
with the payload that its digest names, and the digest is computed anew from the
stored bytes on every read. Both tables are Parquet, so records are found by
column and any number of executors read and write at once;
``write_warc_files`` renders records in the standard file format.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.storage import write_table

REVISIT_FROM = 100
CRLF = "\r\n"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def write_archive(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url",
                  html_col: str = "html", date: str = "2024-01-01T00:00:00Z",
                  revisit_from: int = REVISIT_FROM) -> None:
    """Archive every row of ``pages`` under the new folder ``path``.

    Of pages with equal payloads of at least ``revisit_from`` bytes, the one with
    the smallest id is a response and the others are revisits that refer to it.
    Null html is an empty payload, a null url an empty target. A null id counts
    as larger than all others; rows that repeat a response's id with the same
    payload are responses too. ``date`` is the capture time put in the headers. An empty
    table gives an empty archive, other columns are ignored, and a task's memory
    follows its longest page.
    """
    payload = F.coalesce(F.col(html_col), F.lit("")).cast("binary")
    rows = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"),
                        payload.alias("payload")).withColumn("digest", F.sha2("payload", 256))
    narrow = rows.select("page_id", F.coalesce("url", F.lit("")).alias("url"), "digest",
                         F.octet_length("payload").cast("long").alias("length"))
    write_table(narrow, f"{path}/index")
    index = pages.sparkSession.read.parquet(f"{path}/index")
    first = index.groupBy("digest").agg(F.min("page_id").alias("first_id"))

    # Equal digests mean equal payloads, so any row of a digest can give its payload.
    write_table(rows.select("digest", "payload").dropDuplicates(["digest"]), f"{path}/payloads")

    revisit = (F.col("length") >= revisit_from) & ~F.col("page_id").eqNullSafe(F.col("first_id"))
    record_id = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(c.cast("string"), F.lit("")), F.lit(">"))
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value)
    header = F.concat_ws(
        CRLF, F.lit("WARC/1.1"),
        line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", record_id(F.col("page_id"))),
        line("WARC-Date", F.lit(date)),
        line("WARC-Target-URI", F.regexp_replace("url", r"[\r\n]", "")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest"))),
        F.when(revisit, line("WARC-Refers-To", record_id(F.col("first_id")))),
        F.when(revisit, line("WARC-Profile", F.lit(_PROFILE))),
        line("Content-Type", F.lit("text/html; charset=utf-8")),
        line("Content-Length", F.when(revisit, F.lit(0)).otherwise(F.col("length")).cast("string")))
    write_table(index.join(first, "digest").select("page_id", "digest", header.alias("header")), f"{path}/headers")


def header_field(name: str) -> F.Column:
    """A field of a record's header as text; null where the header lacks it."""
    found = F.regexp_extract("header", rf"\r\n{name}: ([^\r\n]*)", 1)
    return F.when(F.col("header").contains(f"{CRLF}{name}: "), found)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Every archived record: (page_id, header, record_type, refers_to,
    payload_bytes, payload_digest, payload).

    Type and reference are read from the header; ``refers_to`` is a string. Size
    and digest are those of the stored payload, which a revisit shares with its
    response. The read fails if a payload no longer has the digest it is filed under.
    """
    actual = F.sha2("payload", 256)
    payloads = spark.read.parquet(f"{path}/payloads").select(
        "digest", "payload", F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.when(actual == F.col("digest"), actual)
        .otherwise(F.raise_error(F.concat(F.lit("damaged payload "), F.col("digest")))).alias("payload_digest"))
    return (spark.read.parquet(f"{path}/headers").withColumn("digest", F.substring(header_field("WARC-Payload-Digest"), 8, 64))
            .join(payloads, "digest")
            .select("page_id", "header", header_field("WARC-Type").alias("record_type"),
                    F.regexp_extract(header_field("WARC-Refers-To"), "<urn:page:(.*)>", 1).alias("refers_to"),
                    "payload_bytes", "payload_digest", "payload"))


def write_warc_files(records: DataFrame, path: str, records_per_file: int = 10_000) -> None:
    """Write records of ``read_archive`` as standard WARC files in a new folder.
    A record ends with two line breaks, which here separate the rows."""
    body = F.when(F.col("record_type") == "response", F.col("payload").cast("string")).otherwise("")
    (records.select(F.concat("header", F.lit(CRLF * 2), body).alias("value"))
     .write.mode("errorifexists").option("lineSep", CRLF * 2)
     .option("maxRecordsPerFile", records_per_file).text(path))
