"""Star-schema loads: staged feeds and shredded entities → dimensions and facts.

Each load is a pure DataFrame function. Countries are matched across feeds by
name after removing outer spaces and upper-casing (full Unicode mapping); the
XML feed decides which countries exist, and names or codes that match nothing
are dropped. Surrogate ids follow the natural-key order, so every load of the
same input agrees on them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.nested import first_child, last_child
from ..functions.numbers import WIDE, strict_number
from ..functions.text import normalize_key, token_list
from ..operators.joins import sorted_join
from ..operators.keys import with_surrogate_keys
from ..sources.elements import child_texts
from ..sources.indicators import AIR_QUALITY, PRECIPITATION, indicator_key, year_of
from ..schemas import TableSpec

NO_REGION = "N/A"
FACT_YEAR = 2015


def conform(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Project ``df`` onto the table's columns and types. Decimals are rounded
    half away from zero; a value that does not fit its declared precision
    fails the job (whatever the session's ANSI setting), so an overflowing
    load never publishes."""
    cols = []
    for name, dtype in spec.columns:
        c = F.col(name)
        if dtype.startswith("decimal("):
            scale = int(dtype[:-1].split(",")[1])
            rounded = F.round(c.cast(WIDE), scale)
            typed = rounded.try_cast(dtype)
            c = F.when(rounded.isNotNull() & typed.isNull(), F.raise_error(F.concat(
                F.lit(f"{spec.name}.{name}: value out of range for {dtype}: "),
                rounded.cast("string")))).otherwise(typed)
        else:
            c = c.cast(dtype)
        cols.append(c.alias(name))
    return df.select(*cols)


def named_countries(countries: DataFrame) -> DataFrame:
    """XML countries that have a first name, with their matching key."""
    return (countries.withColumn("nm_country", first_child("names"))
            .filter(F.col("nm_country").isNotNull())
            .withColumn("name_key", normalize_key("nm_country")))


def dim_country_rows(countries: DataFrame, survey: DataFrame) -> DataFrame:
    """Distinct (nm_country, region) pairs, before keys: each named XML country
    with the region of every survey record of the same name, or 'N/A'."""
    xml = named_countries(countries).select("nm_country", "name_key")
    regions = survey.select(normalize_key("country_name").alias("name_key"), "region")
    joined = sorted_join(xml, regions, "name_key", "left")
    return joined.select("nm_country",
                         F.coalesce("region", F.lit(NO_REGION)).alias("region")).distinct()


def load_dim_country(countries: DataFrame, survey: DataFrame) -> DataFrame:
    rows = dim_country_rows(countries, survey)
    return with_surrogate_keys(rows, "id_country", ["nm_country", "region"]).select(
        "id_country", "nm_country", "region")


def country_ids_by_name(dim_country: DataFrame) -> DataFrame:
    """(name_key, id_country) for every dimension row."""
    return dim_country.select(normalize_key("nm_country").alias("name_key"), "id_country")


def country_ids_by_code(countries: DataFrame, dim_country: DataFrame) -> DataFrame:
    """(code, id_country): each XML country's normalized car_code with the ids
    of the dimension rows its first name matches."""
    codes = named_countries(countries).select(normalize_key("car_code").alias("code"), "name_key")
    return sorted_join(codes.filter(F.col("code").isNotNull()),
                       country_ids_by_name(dim_country), "name_key").select("code", "id_country")


def _first_listed(countries: DataFrame, dim_country: DataFrame, list_col: str,
                  out: str) -> DataFrame:
    named = named_countries(countries).select("name_key", first_child(list_col).alias(out))
    return (sorted_join(named.filter(F.col(out).isNotNull()), country_ids_by_name(dim_country), "name_key")
            .select("id_country", out).distinct())


def load_dim_religion(countries: DataFrame, dim_country: DataFrame) -> DataFrame:
    """First listed religion of each country, whatever the percentages."""
    return _first_listed(countries, dim_country, "religions", "nm_religion")


def load_dim_language(countries: DataFrame, dim_country: DataFrame) -> DataFrame:
    """First listed language of each country."""
    return _first_listed(countries, dim_country, "languages", "nm_language")


def _token_pairs(entities: DataFrame, tokens, name_out: str, code_ids: DataFrame) -> DataFrame:
    """Explode each entity's distinct code tokens and resolve them; an equi-join
    on whole tokens instead of a substring test, so no nested-loop join."""
    exploded = entities.select("fonte", "position", first_child("names").alias(name_out),
                               F.explode(tokens).alias("code"))
    return sorted_join(exploded, code_ids, "code")


def load_dim_organization(organizations: DataFrame, countries: DataFrame,
                          dim_country: DataFrame) -> DataFrame:
    """One row per organization element and member country, keyed per pair."""
    tokens = token_list(F.array_join("member_lists", " "))
    pairs = _token_pairs(organizations, tokens, "nm_organization",
                         country_ids_by_code(countries, dim_country))
    keyed = with_surrogate_keys(pairs.select("fonte", "position", "id_country", "nm_organization"),
                                "id_organization", ["fonte", "position", "id_country"])
    return keyed.select("id_organization", "id_country", "nm_organization")


def load_dim_sea(seas: DataFrame, countries: DataFrame, dim_country: DataFrame) -> DataFrame:
    """One row per sea element and bordering country, keyed per pair."""
    pairs = _token_pairs(seas, token_list("country"), "nm_sea",
                         country_ids_by_code(countries, dim_country))
    keyed = with_surrogate_keys(pairs.select("fonte", "position", "id_country", "nm_sea"),
                                "id_sea", ["fonte", "position", "id_country"])
    return keyed.select("id_sea", "id_country", "nm_sea")


def load_dim_airport(airports: DataFrame, countries: DataFrame,
                     dim_country: DataFrame) -> DataFrame:
    """Every named airport whose country code resolves; no de-duplication."""
    named = (airports.select("fonte", "position", first_child("names").alias("nm_airport"),
                             normalize_key("country").alias("code"))
             .filter(F.col("nm_airport").isNotNull()))
    resolved = sorted_join(named, country_ids_by_code(countries, dim_country), "code")
    keyed = with_surrogate_keys(resolved.select("fonte", "position", "id_country", "nm_airport"),
                                "id_airport", ["fonte", "position", "id_country"])
    return keyed.select("id_airport", "id_country", "nm_airport")


def load_dim_city(elements: DataFrame, dim_country: DataFrame) -> DataFrame:
    """Every named city inside a country directly under the root, once per dimension row of
    that country. The innermost province around it counts, and its last listed population."""
    around = F.get("enclosing", F.lit(1))
    province = F.try_element_at(F.filter("enclosing", lambda e: e["tag"] == "province"), F.lit(-1))
    cities = elements.filter((F.col("tag") == "city") & (around["tag"] == "country")).select(
        "fonte", "doc_id", "position", normalize_key(around["name"]).alias("name_key"), province["name"].alias("nm_province"),
        first_child(child_texts("name")).alias("nm_city"),
        F.trim(last_child(child_texts("population"))).try_cast("bigint").alias("population"))
    resolved = sorted_join(cities.filter("nm_city IS NOT NULL"), country_ids_by_name(dim_country), "name_key").drop("name_key")
    return with_surrogate_keys(resolved, "id_city", ["fonte", "doc_id", "position", "id_country"])


def weather_readings(records: DataFrame) -> DataFrame:
    """Air-quality and precipitation records with a value, keyed for matching:
    (name_key, country_name, year, is_air, value)."""
    code = indicator_key("indicator_id")
    return (records.filter(code.isin(AIR_QUALITY, PRECIPITATION) & F.col("value").isNotNull())
            .select(normalize_key("country_name").alias("name_key"), "country_name",
                    year_of("date").alias("year"), (code == AIR_QUALITY).alias("is_air"),
                    "value"))


def load_ft_weather_metrics(records: DataFrame, dim_country: DataFrame) -> DataFrame:
    """Largest air and rain reading per country and year, every fetch counted.

    Readings are reduced to one row per (name, year) first, so a country
    requested over and over (a hot key) is collapsed by partial aggregation
    before anything is shuffled or joined. Returns wide decimals; ``conform``
    narrows them to the table types.
    """
    per_name = weather_readings(records).groupBy("name_key", "year").agg(
        F.max(F.when(F.col("is_air"), F.col("value"))).alias("avg_air_quality"),
        F.max(F.when(~F.col("is_air"), F.col("value"))).alias("avg_precipitation"))
    joined = sorted_join(per_name, country_ids_by_name(dim_country), "name_key")
    return joined.groupBy("id_country", "year").agg(
        F.max("avg_air_quality").alias("avg_air_quality"),
        F.max("avg_precipitation").alias("avg_precipitation"))


# Survey staging column → fact column.
SURVEY_TO_FACT = [
    ("happiness_score", "happiness_score"),
    ("gdp_per_capita", "economy_score"),
    ("freedom", "freedom_score"),
    ("corruption_percept", "gov_corruption"),
    ("generosity", "generosity_score"),
    ("life_expectancy", "health_score"),
    ("social_support", "family_score"),
    ("dystopia_residual", "dystopia_compare_score"),
]


def country_rates(countries: DataFrame) -> DataFrame:
    """Per named XML country: last population and first economic rates. Text that is no
    number fails the job."""
    return named_countries(countries).select(
        "name_key",
        strict_number(last_child("populations"), "bigint", "population").alias("population"),
        *[strict_number(rate, WIDE, rate).alias(f"{rate}_pct") for rate in ("infant_mortality", "unemployment", "inflation")])


def load_ft_country_metrics(survey: DataFrame, countries: DataFrame, dim_country: DataFrame,
                            year: int = FACT_YEAR) -> DataFrame:
    """Survey records matched to the country dimension, for one year, with
    population and rates from the XML country of the same name (left join)."""
    scores = survey.select(normalize_key("country_name").alias("name_key"),
                           *[F.col(src).alias(dst) for src, dst in SURVEY_TO_FACT])
    matched = sorted_join(scores, country_ids_by_name(dim_country), "name_key")
    with_rates = sorted_join(matched, country_rates(countries), "name_key", "left")
    return with_rates.select(
        "id_country", F.lit(year).alias("year"), "population",
        *[dst for _, dst in SURVEY_TO_FACT],
        "infant_mortality_pct", "unemployment_pct", "inflation_pct")

