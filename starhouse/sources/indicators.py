"""Indicator JSON feed: landed API pages → staged elements and typed records.

A page body is ``[metadata, [record, ...]]``; error responses are a
one-element array and empty responses carry ``null`` as second element. Bodies
are parsed once into Spark's Variant type on the executors. Numbers are kept in it
as written, each on its own record, so no digit is lost and reports can test how a
number is spelt.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.nested import json_elements, json_text, size_or_zero
from ..functions.text import base_name, normalize_key

# Indicator codes the warehouse reads, with the file each is landed under.
AIR_QUALITY = "EN.ATM.PM25.MC.M3"
PRECIPITATION = "AG.LND.PRCP.MM"
SURFACE_AREA = "AG.SRF.TOTL.K2"
AIR_QUALITY_FILE = "worldbankAirQualityCountries.json"
PRECIPITATION_FILE = "worldbankPrecipitationCountries.json"
AREA_FILE = "worldbankAreaCountries.json"
KNOWN_INDICATORS = [AIR_QUALITY, PRECIPITATION, SURFACE_AREA]

# Exact decimal type of shredded values.
VALUE_TYPE = "decimal(38,24)"


# A JSON string, or a number that isn't a key.
_TOKEN = (r'("[^"\\]*+(?:\\.[^"\\]*+)*+")'
          r'|(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?)(?![0-9]|\s*+:)')
# What stands before a number kept as text. JSON bodies hold no such sign unescaped.
_NUMBER, _END = "\x01", "\x02"


def _with_written_numbers(body: str) -> Column:
    """A JSON text in which each number is a string: the mark and the number as written.
    JSON parsers keep strings whole, but read exponent forms as inexact doubles."""
    # Both kinds of token get marks, then those around nothing, behind the strings, go.
    marked = F.regexp_replace(body, _TOKEN, f"$1{_NUMBER}$2{_END}")
    marked = F.replace(marked, F.lit(_NUMBER + _END), F.lit(""))
    return F.replace(F.replace(marked, F.lit(_NUMBER), F.lit('"\\u0001')), F.lit(_END), F.lit('"'))


def _plain_json(text: Column) -> Column:
    """JSON text with marked numbers as numbers again."""
    return F.regexp_replace(text, r'"\\u0001([^"]*)"', "$1")


def _text_at(record: str, path: str) -> Column:
    """A JSON scalar as text, numbers as written; NULL when missing or JSON null."""
    return F.replace(json_text(record, path), F.lit(_NUMBER), F.lit(""))


def parsed_pages(pages: DataFrame) -> DataFrame:
    """Pages with ``doc``, the parsed body (NULL when the body is not JSON), in which numbers
    are texts as written.

    Pages that already carry ``doc`` (a stored parse) are returned as they are.
    """
    if "doc" in pages.columns:
        return pages
    return pages.withColumn("doc", F.try_parse_json(_with_written_numbers("body")))


def parse_pages(pages: DataFrame) -> DataFrame:
    """The pages with their parsed body in place of the text, for storing once
    and reusing: Variant values are stored in binary form, so later readers
    do not parse JSON again."""
    return parsed_pages(pages).withColumn("valid", F.col("doc").isNotNull()).drop("body")


def stage_elements(pages: DataFrame) -> DataFrame:
    """One row per top-level element of each page body.

    A top-level array gives one row per element in order, any other value a
    single row. Returns (page_id, element_pos, source, json_data, valid):
    ``valid`` is false for bodies that are not JSON (one row each, so callers
    can fail or set them aside).
    """
    parsed = parsed_pages(pages)
    elements = F.when(F.col("doc").isNull(), F.array(F.lit(None).cast("variant"))).otherwise(
        F.coalesce(json_elements("doc"), F.array("doc")))
    return parsed.select(
        "page_id", base_name("file_path").alias("source"),
        F.col("doc").isNotNull().alias("valid"),
        F.posexplode(elements).alias("element_pos", "element"),
    ).select("page_id", (F.col("element_pos") + 1).alias("element_pos"), "source",
             _plain_json(F.to_json("element")).alias("json_data"), "valid")


def records(pages: DataFrame) -> DataFrame:
    """Typed records: elements of each page's second top-level element when
    that element is an array. Error and empty responses give no rows.

    Returns page_id, record_pos (1-based), fetched_at, source, file_path, indicator_id,
    country_id, country_name, date, value_text (the number as written), value
    (its exact decimal), plus the raw record Variant ``record``.
    """
    parsed = parsed_pages(pages).filter(F.col("doc").isNotNull())
    value_text = _text_at("record", "$.value")
    return parsed.select(
        "page_id", "fetched_at", "file_path", base_name("file_path").alias("source"),
        F.posexplode(json_elements("doc", "$[1]")).alias("pos", "record"),
    ).select(
        "page_id", (F.col("pos") + 1).alias("record_pos"), "fetched_at", "source", "file_path",
        _text_at("record", "$.indicator.id").alias("indicator_id"),
        _text_at("record", "$.country.id").alias("country_id"),
        _text_at("record", "$.country.value").alias("country_name"),
        _text_at("record", "$.date").alias("date"),
        value_text.alias("value_text"),
        value_text.try_cast(VALUE_TYPE).alias("value"),
        "record",
    )


def _spelling_free(text: Column) -> Column:
    """A scalar's text in which all spellings of one number are the same: its digits without
    zeros around them, and the power of ten they stand for."""
    fraction = F.regexp_extract(text, r"\.([0-9]+)", 1)
    digits = F.ltrim(F.concat(F.regexp_extract(text, "^.-?([0-9]+)", 1), fraction), F.lit("0"))
    kept = F.rtrim(digits, F.lit("0"))
    exponent = F.coalesce(F.regexp_extract(text, "[eE]([+-]?[0-9]+)$", 1).try_cast("decimal(38,0)"), F.lit(0))
    power = exponent - F.length(fraction) + F.length(digits) - F.length(kept)
    number = F.when(kept == "", "0").otherwise(F.concat(F.regexp_extract(text, "^.(-?)", 1), kept, F.lit("e"), power.cast("string")))
    return F.when(F.startswith(text, F.lit(_NUMBER)), F.concat(F.lit(_NUMBER), number)).otherwise(text)


def answer_digest() -> Column:
    """A digest of the readings (country, date, value) of a parsed page, whatever their order,
    repeats and number spelling; NULL when the page is no answer."""
    paths = {"country": "$.country.id", "date": "$.date", "value": "$.value"}
    # Texts are taken out first, as their spelling is looked at many times.
    texts = F.transform(json_elements("doc", "$[1]"), lambda record: F.struct(*[
        json_text(record, path).alias(name) for name, path in paths.items()]))
    readings = F.transform(texts, lambda text: F.to_json(F.struct(*[_spelling_free(text[name]).alias(name) for name in paths])))
    return F.sha2(F.array_join(F.array_sort(F.array_distinct(readings)), "\n"), 256)


def indicator_key(c) -> Column:
    """Indicator id as matched by the loads: trimmed and upper-cased."""
    return normalize_key(c)


def year_of(c) -> Column:
    """A record's date text as an integer year (NULL when not an integer)."""
    return F.trim(c if isinstance(c, Column) else F.col(c)).try_cast("int")


def record_entries(pages: DataFrame) -> DataFrame:
    """Every top-level key and value of every record, as a long table.

    Strings give their plain text, numbers their value, booleans 'true' or
    'false', objects and arrays their JSON text, and JSON null NULL.
    Returns (page_id, record_pos, key, value).
    """
    recs = records(pages)
    as_map = F.try_variant_get("record", "$", "map<string,string>")
    value = F.when(F.startswith("value", F.lit(_NUMBER)), F.substring("value", 2, 1 << 30)).otherwise(_plain_json(F.col("value")))
    return recs.select("page_id", "record_pos", F.explode(as_map).alias("key", "value")).select(
        "page_id", "record_pos", "key", value.alias("value"))


def page_shapes(pages: DataFrame) -> DataFrame:
    """Per page: source, whether it is an error or empty response, and its
    record and null-value counts."""
    parsed = parsed_pages(pages)
    first = F.try_variant_get("doc", "$[0]", "variant")
    second_records = json_elements("doc", "$[1]")
    is_error = F.coalesce(F.try_variant_get(first, "$.message", "variant").isNotNull(),
                          F.lit(False))
    null_values = F.aggregate(
        F.coalesce(second_records, F.array().cast("array<variant>")), F.lit(0).cast("long"),
        lambda acc, r: acc + F.when(
            F.try_variant_get(r, "$.value", "variant").isNull()
            | F.is_variant_null(F.try_variant_get(r, "$.value", "variant")), 1).otherwise(0))
    return parsed.select(
        base_name("file_path").alias("source"), "country_code",
        is_error.alias("is_error"),
        (~is_error & second_records.isNull()).alias("is_empty"),
        size_or_zero(second_records).cast("long").alias("records"),
        null_values.alias("null_values"),
    )
