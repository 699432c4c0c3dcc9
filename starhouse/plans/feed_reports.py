"""Reports read straight from the shredded feeds (XML entities and JSON
records) and the staged survey, plus feed-quality and indicator analytics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.nested import concat_children, first_child, json_elements, size_or_zero
from ..functions.numbers import INTEGER, WIDE, exact_mean, is_integer_text, masked_number, round_rational
from ..functions.text import normalize_key, tokens_with_repeats, token_count
from ..operators.joins import sorted_join
from ..operators.keys import with_surrogate_keys
from ..operators.ranks import rank_by_value
from ..sources.indicators import (AIR_QUALITY_FILE, KNOWN_INDICATORS, PRECIPITATION_FILE,
                                  indicator_key, year_of)
from . import loads

DEFAULT_ORG = "org-UN"


# --- XML -------------------------------------------------------------------

def xml_members_of(countries: DataFrame, org: str = DEFAULT_ORG) -> DataFrame:
    """Countries whose memberships attribute contains ``org`` as a substring
    (case-sensitive, so look-alike codes qualify too)."""
    return (countries.filter(F.col("memberships").contains(org))
            .select(first_child("names").alias("country_name"), "memberships"))


def membership_leaderboard(countries: DataFrame, org: str = DEFAULT_ORG) -> DataFrame:
    """Members of ``org`` ranked by their number of membership tokens."""
    rows = xml_members_of(countries, org).select(
        "country_name", token_count("memberships").cast("int").alias("num_organizations"))
    ranked = rank_by_value(rows, "num_organizations", "ranking")
    return ranked.select("country_name", "num_organizations", "ranking").orderBy("ranking")


def xml_membership_rank(countries: DataFrame, org: str = DEFAULT_ORG,
                        country: str = "Meridia") -> DataFrame:
    """The leaderboard rows of one exactly named country, ranked before filtering."""
    return membership_leaderboard(countries, org).filter(F.col("country_name") == country)


def xml_high_unemployment(countries: DataFrame, above: float = 20) -> DataFrame:
    """Countries whose unemployment (mask 999.999) exceeds ``above``, highest first."""
    rate = masked_number("unemployment", 3, 3)
    return (countries.select(first_child("names").alias("country_name"),
                             first_child("governments").alias("government"),
                             "unemployment", rate.alias("__rate"))
            .filter(F.col("__rate") > F.lit(above))
            .orderBy(F.col("__rate").desc())
            .select("country_name", "government", "unemployment"))


def population_counts(elements: DataFrame) -> DataFrame:
    """(name_key, counts): the dated population counts of each country under a root, by year.
    Of several for one year, the last listed holds."""
    countries = elements.filter((F.col("tag") == "country") & (F.size("enclosing") == 1))
    first_name = F.get(F.filter("children", lambda c: c["tag"] == "name"), F.lit(0))["text"]
    listed = countries.select(normalize_key(first_name).alias("name_key"), "doc_id", "position",
                              F.posexplode(F.filter("children", lambda c: c["tag"] == "population")).alias("turn", "c"))
    year, count = F.try_element_at("c.attributes", F.lit("year")), F.col("c.text")
    return (listed.filter(F.col("name_key").isNotNull() & is_integer_text(year) & is_integer_text(count))
            .groupBy("name_key", F.trim(year).cast("int").alias("year"))
            .agg(F.max_by(F.trim(count).cast("bigint"), F.struct("doc_id", "position", "turn")).alias("population"))
            .groupBy("name_key").agg(F.sort_array(F.collect_list(F.struct("year", "population"))).alias("counts")))


def country_year_panel(dim_country: DataFrame, elements: DataFrame, weather: DataFrame, fact: DataFrame,
                       first: int = 1995, last: int = 2015) -> DataFrame:
    """Every country in every year, with its population, weather and happiness.

    Between two counts the population follows a straight line; before the first and after
    the last it is unknown. Nothing else is filled in."""
    rows = (sorted_join(dim_country.withColumn("name_key", normalize_key("nm_country")),
                        population_counts(elements), "name_key", "left")
            .withColumn("year", F.explode(F.sequence(F.lit(first), F.lit(last)))))
    rows = rows.withColumn("before", F.try_element_at(F.filter("counts", lambda c: c["year"] <= F.col("year")), F.lit(-1))) \
        .withColumn("after", F.get(F.filter("counts", lambda c: c["year"] >= F.col("year")), F.lit(0)))
    counted = F.coalesce(F.col("before.year") == F.col("year"), F.lit(False))
    span, gone = F.col("after.year") - F.col("before.year"), F.col("year") - F.col("before.year")
    weighed = (F.col("before.population").cast(INTEGER) * (span - gone) + F.col("after.population").cast(INTEGER) * gone)
    between = round_rational(weighed, span, 0).cast("bigint")
    measured = sorted_join(rows, weather, ["id_country", "year"], "left")
    return (sorted_join(measured, fact.select("id_country", "year", "happiness_score"), ["id_country", "year"], "left")
            .select("nm_country", "region", "year", F.when(counted, F.col("before.population")).otherwise(between).alias("population"),
                    counted.alias("counted"), F.col("avg_air_quality").alias("air_quality"),
                    F.col("avg_precipitation").alias("precipitation"), "happiness_score"))


def _xml_escape(c: Column) -> Column:
    return F.replace(F.replace(F.replace(c, F.lit("&"), F.lit("&amp;")),
                               F.lit("<"), F.lit("&lt;")), F.lit(">"), F.lit("&gt;"))


def xml_country_export(parsed: DataFrame, n: int = 5) -> DataFrame:
    """Per document, a ``world_data`` element with the concatenated names and
    governments of its first ``n`` countries, indented two spaces per level."""
    first = F.slice(F.coalesce(F.col("geo.country"), F.array()), 1, n)
    rendered = F.transform(first, lambda c: F.concat(
        F.lit("  <country>\n    <name>"), _xml_escape(concat_children(c["name"])),
        F.lit("</name>\n    <government>"), _xml_escape(concat_children(c["government"])),
        F.lit("</government>\n  </country>\n")))
    return parsed.select(F.concat(F.lit("<world_data>\n"), F.array_join(rendered, ""),
                                  F.lit("</world_data>")).alias("formatted_xml"))


def staged_airports(airports: DataFrame) -> DataFrame:
    """Every airport with code, country code, first name, coordinates and elevation as text."""
    return airports.select(F.col("iatacode").alias("iata"), F.col("country").alias("pais"),
                           first_child("names").alias("nome_aeroporto"),
                           F.col("latitude").alias("lat"), F.col("longitude").alias("lon"),
                           F.col("elevation").alias("elevacao"))


def xml_document_profile(staged: DataFrame, parsed: DataFrame) -> DataFrame:
    """Per document: kept entity counts (direct children of the root, from
    the parse), and the pruned text's size in KB and line count."""
    text = F.col("dados_xml")
    counts = parsed.select(
        "fonte", *[size_or_zero(f"geo.{kind}").cast("int").alias(out)
                   for kind, out in (("country", "countries"), ("organization", "organizations"),
                                     ("sea", "seas"), ("airport", "airports"))])
    sizes = staged.select(
        "fonte", F.floor(F.length(text) / 1024).cast("int").alias("size_kb"),
        F.size(F.split(F.regexp_replace(text, r"\n$", ""), "\n")).cast("int").alias("line_count"))
    return counts.join(sizes, "fonte").select(
        "fonte", "countries", "organizations", "seas", "airports", "size_kb", "line_count")


def unresolved_member_codes(organizations: DataFrame, seas: DataFrame, airports: DataFrame,
                            countries: DataFrame) -> DataFrame:
    """Codes in organization, sea and airport elements that match no country's car_code."""
    org_codes = organizations.select(F.lit("organization").alias("kind"), F.explode(
        tokens_with_repeats(F.array_join("member_lists", " "))).alias("code"))
    sea_codes = seas.select(F.lit("sea").alias("kind"),
                            F.explode(tokens_with_repeats("country")).alias("code"))
    airport_codes = airports.select(F.lit("airport").alias("kind"),
                                    normalize_key("country").alias("code")) \
        .filter(F.col("code").isNotNull())
    known = countries.select(normalize_key("car_code").alias("code")).filter(
        F.col("code").isNotNull()).distinct()
    codes = org_codes.unionByName(sea_codes).unionByName(airport_codes)
    counted = codes.groupBy("kind", "code").agg(F.count(F.lit(1)).alias("occurrences"))
    return counted.join(known, "code", "left_anti").select("kind", "code", "occurrences")


def duplicate_country_names(countries: DataFrame, survey: DataFrame) -> DataFrame:
    """Normalized names held by more than one XML country or survey record."""
    xml = loads.named_countries(countries).select(F.lit("xml").alias("feed"), "nm_country")
    srv = survey.filter(F.col("country_name").isNotNull()).select(
        F.lit("survey").alias("feed"), F.col("country_name").alias("nm_country"))
    names = xml.unionByName(srv).withColumn("name_key", normalize_key("nm_country"))
    # Count and de-duplicate spellings per key before any per-key collection.
    spelled = names.groupBy("feed", "name_key", "nm_country").agg(F.count(F.lit(1)).alias("__n"))
    return (spelled.groupBy("feed", "name_key").agg(
        F.sum("__n").cast("bigint").alias("occurrences"),
        F.sort_array(F.collect_list("nm_country")).alias("spellings"))
        .filter(F.col("occurrences") > 1))


# --- JSON ------------------------------------------------------------------

def json_poor_air_quality(records: DataFrame, year: str = "2015", above: float = 100) -> DataFrame:
    """Air-quality readings of ``year`` above ``above`` once rounded to 2 places."""
    value = masked_number("value_text", 9, 15)
    rounded = F.round(value, 2).cast("decimal(11,2)")
    return (records.filter(F.col("file_path").contains(AIR_QUALITY_FILE)
                           & (F.col("date") == year))
            .select("page_id", "record_pos", "country_name",
                    rounded.alias("air_quality_round"), F.col("date").alias("year"))
            .filter(F.col("air_quality_round") > F.lit(above).cast(WIDE)))


def json_mean_precipitation(records: DataFrame, first: int = 2005, last: int = 2015) -> DataFrame:
    """Mean precipitation (mask 99999, 2 places) per country name over a year range."""
    year = masked_number("date", 4, 0)
    value = masked_number("value_text", 5, 0)
    kept = records.filter(F.col("file_path").contains(PRECIPITATION_FILE)
                          & year.between(first, last))
    return kept.groupBy("country_name").agg(
        exact_mean(value, 0, 2).cast("decimal(12,2)").alias("air_precipitation_round"))


def _known_indicator_records(records: DataFrame) -> DataFrame:
    code = indicator_key("indicator_id")
    return records.filter(code.isin(*KNOWN_INDICATORS)).select(
        code.alias("indicator_id"), year_of("date").alias("year"),
        normalize_key("country_name").alias("name_key"), "value", "fetched_at", "page_id",
        "record_pos")


def _names(dim_country: DataFrame) -> DataFrame:
    return dim_country.select(normalize_key("nm_country").alias("name_key"), "nm_country",
                              "id_country")


def indicator_coverage(records: DataFrame, dim_country: DataFrame) -> DataFrame:
    """Per indicator and year: records, records with a value, and distinct known
    countries among records with a value. Records are reduced per name first."""
    per_name = _known_indicator_records(records).groupBy("indicator_id", "year", "name_key").agg(
        F.count(F.lit(1)).alias("__records"), F.count("value").alias("__non_null"))
    ids = _names(dim_country).select("name_key", "id_country")
    joined = sorted_join(per_name, ids, "name_key", "left")
    # A name matching several dimension rows must not count its records twice.
    totals = per_name.groupBy("indicator_id", "year").agg(
        F.sum("__records").alias("records"), F.sum("__non_null").alias("non_null"))
    covered = joined.filter(F.col("__non_null") > 0).groupBy("indicator_id", "year").agg(
        F.count_distinct("id_country").alias("countries"))
    return (totals.join(covered, ["indicator_id", "year"], "left")
            .select("indicator_id", "year", F.col("records").cast("bigint"),
                    F.col("non_null").cast("bigint"),
                    F.coalesce("countries", F.lit(0)).cast("bigint").alias("countries")))


def conflicting_readings(records: DataFrame, dim_country: DataFrame) -> DataFrame:
    """(country, indicator, year) whose records disagree on the exact value."""
    values = (_known_indicator_records(records).filter(F.col("value").isNotNull())
              .select("name_key", "indicator_id", "year", "value").distinct())
    names = _names(dim_country).select("name_key", "nm_country").distinct()
    joined = sorted_join(values, names, "name_key").select(
        "nm_country", "indicator_id", "year", "value").distinct()
    return (joined.groupBy("nm_country", "indicator_id", "year").agg(
        F.count(F.lit(1)).alias("distinct_values"), F.min("value").alias("min_value"),
        F.max("value").alias("max_value"))
        .filter(F.col("distinct_values") > 1))


def latest_indicator_values(records: DataFrame, dim_country: DataFrame) -> DataFrame:
    """Value of the most recently fetched page per (country, indicator, year);
    later page ids break ties. ``max_by`` aggregates partially, so repeated
    requests of one country are reduced before the shuffle."""
    order = F.struct("fetched_at", "page_id", "record_pos")
    latest = _known_indicator_records(records).groupBy("name_key", "indicator_id", "year").agg(
        F.max_by(F.struct("value", "fetched_at"), order).alias("w"))
    names = _names(dim_country).select("name_key", "nm_country").distinct()
    return sorted_join(latest, names, "name_key").select(
        "nm_country", "indicator_id", "year", F.col("w.value").alias("value"),
        F.col("w.fetched_at").alias("fetched_at"))


def approx_distinct_names(records: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per source file: exact record count and an estimate of distinct names."""
    return records.groupBy("source").agg(
        F.count(F.lit(1)).alias("records"),
        F.approx_count_distinct(normalize_key("country_name"), rsd).alias("approx_names"))


def indicator_page_profile(shapes: DataFrame) -> DataFrame:
    """Per source file: pages, error and empty responses, records, null values, requests."""
    return shapes.groupBy("source").agg(
        F.count(F.lit(1)).alias("pages"),
        F.count_if("is_error").alias("error_pages"),
        F.count_if("is_empty").alias("empty_pages"),
        F.sum("records").cast("bigint").alias("records"),
        F.sum("null_values").cast("bigint").alias("null_values"),
        F.count_distinct("country_code").alias("requests"))


def unmatched_feed_names(survey: DataFrame, records: DataFrame, dim_country: DataFrame) -> DataFrame:
    """Survey and indicator names that match no country; occurrences per exact name."""
    srv = survey.filter(F.col("country_name").isNotNull()).groupBy("country_name").agg(
        F.count(F.lit(1)).alias("occurrences")).select(
        F.lit("survey").alias("feed"), F.col("country_name").alias("name"), "occurrences")
    ind = loads.weather_readings(records).groupBy("country_name").agg(
        F.count(F.lit(1)).alias("occurrences")).select(
        F.lit("indicator").alias("feed"), F.col("country_name").alias("name"), "occurrences")
    keys = _names(dim_country).select("name_key").distinct()
    names = srv.unionByName(ind).withColumn("name_key", normalize_key("name"))
    return sorted_join(names, keys, "name_key", "left_anti").select("feed", "name", "occurrences")


def resolve_alternative_names(unmatched: DataFrame, countries: DataFrame) -> DataFrame:
    """Countries that an unmatched feed name may mean: those listing it among
    the names after their first. More than one candidate leaves it ambiguous."""
    others = F.slice("names", F.lit(2), size_or_zero("names"))
    known = (loads.named_countries(countries).select("nm_country", F.explode(others).alias("other"))
             .select("nm_country", normalize_key("other").alias("name_key")).distinct())
    candidates = known.groupBy("name_key").agg(F.count(F.lit(1)).alias("candidates"))
    return (unmatched.withColumn("name_key", normalize_key("name"))
            .join(known, "name_key").join(candidates, "name_key")
            .select("feed", "name", "nm_country", "occurrences", "candidates"))


def indicator_revisions(pages: DataFrame, records: DataFrame) -> DataFrame:
    """Records compared and changed between each re-fetched page and the fetch
    of the same request before it. Error and empty responses are passed over.

    Pages are numbered in fetch order, so each finds its predecessor by an
    equi-join and a request fetched over and over is never one task's work.
    """
    request = ["indicator_code", "country_code", "page_no"]
    fetched = with_surrogate_keys(
        pages.filter(json_elements("doc", "$[1]").isNotNull()).select(*request, "fetched_at", "page_id"),
        "place", request + ["fetched_at", "page_id"])
    earlier = fetched.select(*request, (F.col("place") + 1).alias("place"),
                             F.col("page_id").alias("earlier_page_id"))
    refetched = fetched.join(earlier, request + ["place"]).drop("place")
    sides = refetched.select(F.col("page_id").alias("refetch"), "page_id", F.lit(True).alias("is_later")) \
        .unionByName(refetched.select(F.col("page_id").alias("refetch"),
                                      F.col("earlier_page_id").alias("page_id"), F.lit(False).alias("is_later")))
    # A repeated (country, date) counts with its first record.
    reading = F.struct("record_pos", "value")
    matched = (records.select("page_id", "record_pos", "country_id", "date", "value").join(sides, "page_id")
               .groupBy("refetch", "country_id", "date")
               .agg(F.min(F.when(F.col("is_later"), reading)).alias("now"),
                    F.min(F.when(~F.col("is_later"), reading)).alias("before"))
               .filter(F.col("now").isNotNull() & F.col("before").isNotNull()))
    counts = matched.groupBy(F.col("refetch").alias("page_id")).agg(
        F.count(F.lit(1)).alias("compared"),
        F.count_if(~F.col("now.value").eqNullSafe(F.col("before.value"))).alias("changed"))
    return refetched.join(counts, "page_id", "left").select(
        "page_id", *request, "fetched_at", "earlier_page_id",
        F.coalesce("compared", F.lit(0)).cast("bigint").alias("compared"),
        F.coalesce("changed", F.lit(0)).cast("bigint").alias("changed"))


def survey_quality_report(profile: DataFrame, staged_names: DataFrame,
                          dim_country: DataFrame) -> DataFrame:
    """Per survey file: header, records, blank fields and unmatched names."""
    keys = _names(dim_country).select("name_key").distinct().withColumn("__known", F.lit(True))
    marked = sorted_join(staged_names.withColumn("name_key", normalize_key("country_name")), keys, "name_key", "left")
    unmatched = marked.groupBy("file_path").agg(
        F.count_if(F.col("__known").isNull()).alias("unmatched"))
    return profile.join(unmatched, "file_path", "left").select(
        "file_path", "header", F.col("records").cast("bigint"),
        F.col("blank_fields").cast("bigint"),
        F.coalesce("unmatched", F.lit(0)).cast("bigint").alias("unmatched"))


# --- SQL statements of the JSON reports (DuckDB, over the landed tables) -----
# Numbers are read from the body text, since JSON functions go through
# doubles; each records array is paired with the number-or-null texts of its
# "value" keys, which line up with the records.

_SQL_RECORDS = r"""
WITH pages AS (
  SELECT page_id, file_path,
         CAST(json_extract(body, '$[1]') AS JSON[]) AS recs,
         regexp_extract_all(body, '"value"\s*:\s*(-?[0-9][0-9.eE+-]*|null)', 1) AS vals
  FROM indicator_pages
  WHERE file_path LIKE '%{file}%' AND json_type(body, '$[1]') = 'ARRAY'
), records AS (
  SELECT page_id, unnest(recs) AS rec, unnest(vals) AS value_text
  FROM pages WHERE len(recs) = len(vals)
), fields AS (
  SELECT json_extract_string(rec, '$.country.value') AS country_name,
         json_extract_string(rec, '$.date') AS date, value_text
  FROM records
)
"""

POOR_AIR_QUALITY_SQL = _SQL_RECORDS.replace("{file}", AIR_QUALITY_FILE) + r"""
, kept AS (
  SELECT country_name, date,
         CASE WHEN regexp_full_match(value_text, '[+-]?[0-9]{0,9}(\.[0-9]{0,15})?')
                   AND regexp_matches(value_text, '[0-9]')
              THEN round(TRY_CAST(value_text AS DECIMAL(38,15)), 2) END AS v
  FROM fields WHERE date = '2015'
)
SELECT country_name, CAST(v AS DECIMAL(11,2)) AS air_quality_round, date AS year
FROM kept WHERE v > 100
"""

MEAN_PRECIPITATION_SQL = _SQL_RECORDS.replace("{file}", PRECIPITATION_FILE) + r"""
, kept AS (
  SELECT country_name,
         CASE WHEN regexp_full_match(value_text, '[+-]?[0-9]{1,5}')
              THEN CAST(value_text AS BIGINT) END AS v
  FROM fields
  WHERE regexp_full_match(date, '[+-]?[0-9]{1,4}')
    AND CAST(date AS INTEGER) BETWEEN 2005 AND 2015
), sums AS (
  SELECT country_name, sum(v) AS s, count(v) AS n FROM kept GROUP BY country_name
)
SELECT country_name,
       CASE WHEN n > 0 THEN CAST(sign(s) * ((2 * abs(s) * 100 + n) // (2 * n)) AS DECIMAL(18,0))
                            * CAST(0.01 AS DECIMAL(3,2)) END AS air_precipitation_round
FROM sums
"""

PAGE_PROFILE_SQL = r"""
WITH shaped AS (
  SELECT regexp_extract(file_path, '[^/]*$') AS source, country_code,
         coalesce(json_type(body, '$[0]') = 'OBJECT'
                  AND json_extract(body, '$[0].message') IS NOT NULL, false) AS is_error,
         coalesce(json_type(body, '$[1]') = 'ARRAY', false) AS has_records,
         CASE WHEN json_type(body, '$[1]') = 'ARRAY' THEN json_array_length(body, '$[1]')
              ELSE 0 END AS records,
         CASE WHEN json_type(body, '$[1]') = 'ARRAY'
              THEN json_array_length(body, '$[1]')
                   - len(list_filter(json_extract(body, '$[1][*].value'),
                                     lambda x: json_type(x) <> 'NULL'))
              ELSE 0 END AS null_values
  FROM indicator_pages
)
SELECT source, count(*) AS pages,
       count(*) FILTER (WHERE is_error) AS error_pages,
       count(*) FILTER (WHERE NOT is_error AND NOT has_records) AS empty_pages,
       sum(records) AS records, sum(null_values) AS null_values,
       count(DISTINCT country_code) AS requests
FROM shaped GROUP BY source
"""
