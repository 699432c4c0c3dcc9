"""Geography XML feed: landed documents → staged documents and entity tables.

Documents are bounded (about 1 MB each) and many, so one document is one row
and every step is a per-row expression that Spark spreads over all
executors. Typed shredding uses Spark's ``from_xml`` with a narrow schema
(JVM-side, one parse per document). Only lossless pruning, which must keep
whole subtrees byte-for-byte in meaning, runs Python on the executors, in
Arrow batches.
"""

from __future__ import annotations

import sys
import xml.etree.ElementTree as ET

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from ..functions.nested import or_empty
from ..functions.text import base_name, strip_lines_containing

# Direct children of the root that the warehouse keeps, in staging order.
KEPT_KINDS = ("country", "organization", "sea", "airport")

_TEXTS = "array<string>"
COUNTRY_FIELDS = (f"_car_code string, _memberships string, name {_TEXTS}, "
                  f"population {_TEXTS}, infant_mortality {_TEXTS}, inflation {_TEXTS}, "
                  f"unemployment {_TEXTS}, government {_TEXTS}, religion {_TEXTS}, "
                  f"language {_TEXTS}, border array<struct<_country string>>")
ORGANIZATION_FIELDS = f"name {_TEXTS}, members array<struct<_country string>>"
SEA_FIELDS = f"_country string, name {_TEXTS}"
AIRPORT_FIELDS = (f"_iatacode string, _country string, name {_TEXTS}, latitude {_TEXTS}, "
                  f"longitude {_TEXTS}, elevation {_TEXTS}")

# Schema of one parsed document: the four kept kinds as arrays of their
# direct children, in document order. Other kinds are never materialized.
DOCUMENT_SCHEMA = (f"country array<struct<{COUNTRY_FIELDS}>>, "
                   f"organization array<struct<{ORGANIZATION_FIELDS}>>, "
                   f"sea array<struct<{SEA_FIELDS}>>, "
                   f"airport array<struct<{AIRPORT_FIELDS}>>")

# Texts stay exactly as written (no trimming); malformed XML is an error.
XML_OPTIONS = {"mode": "FAILFAST", "ignoreSurroundingSpaces": "false"}

# Largest number of documents handed to Python in one Arrow batch.
DOCUMENTS_PER_BATCH = 64

# The pruning helpers travel to the executors by value, so Python workers do
# not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def without_doctype(body) -> Column:
    """Document text with every line containing '<!DOCTYPE' removed."""
    return strip_lines_containing(body, "<!DOCTYPE")


def bound_document_batches(spark) -> None:
    """Keep Arrow batches to a bounded number of rows, as documents are large."""
    per_batch = int(spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch"))
    if per_batch > DOCUMENTS_PER_BATCH or per_batch <= 0:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(DOCUMENTS_PER_BATCH))


def parse_documents(docs: DataFrame) -> DataFrame:
    """Parse each document once. Returns (doc_id, fonte, fetched_at, geo)."""
    return docs.select(
        "doc_id", base_name("file_path").alias("fonte"), "fetched_at",
        F.from_xml(without_doctype(F.col("body")), DOCUMENT_SCHEMA, XML_OPTIONS).alias("geo"))


def read_xml_elements(spark, paths, tag: str, schema: str,
                      attribute: str | None = None, contains: str | None = None) -> DataFrame:
    """Elements named ``tag`` at any depth of XML files on disk, one row each,
    optionally kept only when an attribute contains a substring. Each file is
    read by one task, so land many bounded files rather than one huge one."""
    df = (spark.read.option("rowTag", tag).option("ignoreSurroundingSpaces", "false")
          .option("mode", "FAILFAST").schema(schema).xml(paths))
    if attribute and contains is not None:
        df = df.filter(F.col(f"_{attribute}").contains(contains))
    return df


def _exploded(parsed: DataFrame, kind: str) -> DataFrame:
    return parsed.select("doc_id", "fonte", F.posexplode(f"geo.{kind}").alias("pos", "e")) \
        .withColumn("position", (F.col("pos") + 1).cast("int")).drop("pos")


def countries(parsed: DataFrame) -> DataFrame:
    """Country entities: one row per direct country child of each root."""
    e = F.col("e")
    return _exploded(parsed, "country").select(
        "doc_id", "fonte", "position",
        e["_car_code"].alias("car_code"), e["_memberships"].alias("memberships"),
        or_empty(e["name"]).alias("names"), or_empty(e["population"]).alias("populations"),
        F.try_element_at(e["infant_mortality"], F.lit(1)).alias("infant_mortality"),
        F.try_element_at(e["inflation"], F.lit(1)).alias("inflation"),
        F.try_element_at(e["unemployment"], F.lit(1)).alias("unemployment"),
        or_empty(e["government"]).alias("governments"),
        or_empty(e["religion"]).alias("religions"),
        or_empty(e["language"]).alias("languages"),
        or_empty(F.transform(e["border"], lambda b: b["_country"])).alias("borders"))


def organizations(parsed: DataFrame) -> DataFrame:
    """Organization entities: names and each members child's country list."""
    e = F.col("e")
    return _exploded(parsed, "organization").select(
        "doc_id", "fonte", "position", or_empty(e["name"]).alias("names"),
        F.coalesce(F.transform(e["members"], lambda m: m["_country"]),
                   F.array().cast(_TEXTS)).alias("member_lists"))


def seas(parsed: DataFrame) -> DataFrame:
    e = F.col("e")
    return _exploded(parsed, "sea").select(
        "doc_id", "fonte", "position", e["_country"].alias("country"),
        or_empty(e["name"]).alias("names"))


def airports(parsed: DataFrame) -> DataFrame:
    e = F.col("e")
    return _exploded(parsed, "airport").select(
        "doc_id", "fonte", "position", e["_iatacode"].alias("iatacode"),
        e["_country"].alias("country"), or_empty(e["name"]).alias("names"),
        F.try_element_at(e["latitude"], F.lit(1)).alias("latitude"),
        F.try_element_at(e["longitude"], F.lit(1)).alias("longitude"),
        F.try_element_at(e["elevation"], F.lit(1)).alias("elevation"))


ENTITY_BUILDERS = {
    "geo_country": countries,
    "geo_organization": organizations,
    "geo_sea": seas,
    "geo_airport": airports,
}


# --- lossless pruning -------------------------------------------------------

PRUNE_SCHEMA = StructType([
    StructField("dados_xml", StringType()),
    StructField("error", StringType()),
    *[StructField(f"n_{kind}", IntegerType()) for kind in KEPT_KINDS],
])


def prune_document(text: str | None, keep: tuple[str, ...] = KEPT_KINDS) -> tuple:
    """Keep only the named direct children of the root, grouped by kind in
    ``keep`` order and in document order within a kind, each with its whole
    subtree, under a new XML declaration. Returns (pruned text, error, and
    one count per kept kind); a malformed document gives (None, message,
    None...)."""
    if text is None:
        return (None, "missing document", *([None] * len(keep)))
    try:
        root = ET.fromstring(text)  # decoded already, so a declared encoding doesn't count
    except ET.ParseError as exc:
        return (None, f"malformed XML: {exc}", *([None] * len(keep)))
    groups: dict[str, list[ET.Element]] = {kind: [] for kind in keep}
    for child in root:
        if isinstance(child.tag, str) and child.tag in groups:
            groups[child.tag].append(child)
    pruned = ET.Element(root.tag, root.attrib)
    kept = [el for kind in keep for el in groups[kind]]
    pruned.text = "\n  " if kept else "\n"
    for i, el in enumerate(kept):
        el.tail = "\n  " if i + 1 < len(kept) else "\n"
        pruned.append(el)
    body = ET.tostring(pruned, encoding="unicode")
    return ('<?xml version="1.0" encoding="UTF-8"?>\n' + body + "\n", None,
            *[len(groups[kind]) for kind in keep])


@F.pandas_udf(PRUNE_SCHEMA)
def _prune_batch(bodies: pd.Series) -> pd.DataFrame:
    rows = [prune_document(b) for b in bodies]
    return pd.DataFrame(rows, columns=[f.name for f in PRUNE_SCHEMA.fields])


def pruned_documents(docs: DataFrame) -> DataFrame:
    """Each document with DOCTYPE lines removed and pruned to the kept kinds.

    Returns (doc_id, fonte, fetched_at, dados_xml, error, n_country,
    n_organization, n_sea, n_airport); ``error`` is set for malformed
    documents, whose other fields are NULL.
    """
    bound_document_batches(docs.sparkSession)
    return docs.select(
        "doc_id", base_name("file_path").alias("fonte"), "fetched_at",
        _prune_batch(without_doctype(F.col("body"))).alias("p"),
    ).select("doc_id", "fonte", "fetched_at", "p.*")
