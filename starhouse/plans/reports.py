"""Star-schema reports over the published dimensions and facts.

Every mean is rounded half away from zero from its exact value
(``exact_mean``). Ranks and group statistics avoid whole-table windows
(``operators.ranks``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.numbers import INTEGER, WIDE, exact_mean, round_rational, scaled_units
from ..operators.joins import sorted_join
from ..operators.ranks import dense_rank_within, rank_by_value, with_group_stats
from ..sources.indicators import SURFACE_AREA

FACT_SCALE = 4          # scale of the country fact's measures
RAIN_SCALE = 10         # scale of the weather fact's precipitation
AREA_SCALE = 18         # decimal places of a surface area that count
NO_REGION = "N/A"


def _with_country(fact: DataFrame, dim_country: DataFrame, how: str = "inner") -> DataFrame:
    return sorted_join(fact, dim_country, "id_country", how)


def region_happiness(fact: DataFrame, dim_country: DataFrame) -> DataFrame:
    """Mean score (3 places) and number of scored countries per region, happiest first."""
    scored = _with_country(fact, dim_country).filter(F.col("happiness_score").isNotNull())
    return (scored.groupBy("region").agg(
        exact_mean("happiness_score", FACT_SCALE, 3).cast("decimal(13,3)").alias("avg_happiness"),
        F.count(F.lit(1)).alias("country_count"))
        .orderBy(F.col("avg_happiness").desc()))


def _mean_null_as_zero(col: str, digits: int):
    total = F.sum(scaled_units(F.coalesce(F.col(col), F.lit(0)), FACT_SCALE))
    return round_rational(total, F.count(F.lit(1)) * F.lit(10 ** FACT_SCALE).cast(INTEGER), digits)


def region_unemployment_inflation(fact: DataFrame, dim_country: DataFrame) -> DataFrame:
    """Means with missing values counted as zero (2 places), plus how many were missing."""
    rows = _with_country(fact, dim_country)
    return (rows.groupBy("region").agg(
        _mean_null_as_zero("unemployment_pct", 2).cast("decimal(12,2)").alias("avg_unemployment"),
        _mean_null_as_zero("inflation_pct", 2).cast("decimal(12,2)").alias("avg_inflation"),
        F.count(F.lit(1)).alias("country_count"),
        F.count_if(F.col("unemployment_pct").isNull()).alias("null_unemployment_count"),
        F.count_if(F.col("inflation_pct").isNull()).alias("null_inflation_count"))
        .orderBy(F.col("avg_unemployment").desc()))


def region_religion_rank(dim_religion: DataFrame, dim_country: DataFrame) -> DataFrame:
    """Countries per region and religion, dense-ranked by count within the region."""
    counts = (_with_country(dim_religion, dim_country)
              .groupBy("region", F.col("nm_religion").alias("dominant_religion"))
              .agg(F.count(F.lit(1)).alias("religion_count")))
    ranked = dense_rank_within(counts, ["region"], "religion_count", "ranking")
    return ranked.select("region", "dominant_religion", "religion_count", "ranking") \
        .orderBy("region", "dominant_religion")


def countries_without_region(dim_country: DataFrame, dim_religion: DataFrame) -> DataFrame:
    """Countries with a religion whose region is 'N/A' or NULL."""
    rows = sorted_join(dim_country, dim_religion, "id_country")
    return (rows.filter((F.col("region") == NO_REGION) | F.col("region").isNull())
            .select(F.col("nm_country").alias("country_name"),
                    F.col("region").alias("region_status"),
                    F.col("nm_religion").alias("religion"))
            .orderBy("religion", "country_name"))


def happiness_bands(fact: DataFrame, dim_country: DataFrame, happy: float = 7,
                    medium: float = 5) -> DataFrame:
    """'Happy' above ``happy``, 'Medium' above ``medium``, otherwise (NULL too) 'Unhappy'."""
    score = F.col("happiness_score")
    level = F.when(score > happy, "Happy").when(score > medium, "Medium").otherwise("Unhappy")
    return _with_country(fact, dim_country).select(
        F.col("nm_country").alias("country"), level.alias("happiness_level"), "happiness_score")


def _units_and_count(col: str):
    return {f"__s_{col}": F.sum(scaled_units(col, FACT_SCALE)), f"__n_{col}": F.count(col)}


def imputed_economics(fact: DataFrame, dim_country: DataFrame) -> DataFrame:
    """Missing inflation and unemployment filled with the region's mean (3 places), flagged."""
    rows = _with_country(fact, dim_country)
    stats = {**_units_and_count("inflation_pct"), **_units_and_count("unemployment_pct")}
    rows = with_group_stats(rows, ["region"], stats)

    def filled(col: str):
        mean = round_rational(F.col(f"__s_{col}"),
                              F.col(f"__n_{col}") * F.lit(10 ** FACT_SCALE).cast(INTEGER), 3)
        return F.coalesce(F.round(F.col(col), 3).cast("decimal(38,3)"), mean) \
            .cast("decimal(14,3)")

    return rows.select(
        F.col("nm_country").alias("country"), "region",
        filled("inflation_pct").alias("inflation_pct"),
        filled("unemployment_pct").alias("unemployment_pct"),
        F.col("inflation_pct").isNull().cast("int").alias("inflation_was_null"),
        F.col("unemployment_pct").isNull().cast("int").alias("unemployment_was_null"))


def _weather_means():
    return [exact_mean("avg_air_quality", FACT_SCALE, 2).cast("decimal(14,2)").alias("avg_air_quality"),
            exact_mean("avg_precipitation", RAIN_SCALE, 2).cast("decimal(28,2)")
            .alias("avg_precipitation")]


def weather_rollup(weather: DataFrame, dim_country: DataFrame) -> DataFrame:
    """Means (2 places) by (country, region), by country, and overall."""
    rows = _with_country(weather, dim_country)
    return rows.rollup("nm_country", "region").agg(*_weather_means()) \
        .select(F.col("nm_country").alias("country"), "region", "avg_air_quality",
                "avg_precipitation")


def weather_cube(weather: DataFrame, dim_country: DataFrame) -> DataFrame:
    """Means (2 places) over all four grouping sets of country and region."""
    rows = _with_country(weather, dim_country)
    return rows.cube("nm_country", "region").agg(*_weather_means()) \
        .select(F.col("nm_country").alias("country"), "region", "avg_air_quality",
                "avg_precipitation")


def happiness_ranks(fact: DataFrame, dim_country: DataFrame) -> DataFrame:
    """Regional and global rank by score descending; NULL scores rank first."""
    rows = _with_country(fact, dim_country).select(
        "region", F.col("nm_country").alias("country"), "happiness_score")
    rows = rank_by_value(rows, "happiness_score", "regional_rank", partition=["region"])
    rows = rank_by_value(rows, "happiness_score", "global_rank")
    return rows.select("region", "country", "happiness_score", "regional_rank", "global_rank") \
        .orderBy(F.col("region").asc(), F.col("happiness_score").desc_nulls_first())


def happiness_vs_region(fact: DataFrame, dim_country: DataFrame) -> DataFrame:
    """Score as a percentage (2 places) of the region's mean score."""
    rows = _with_country(fact, dim_country)
    rows = with_group_stats(rows, ["region"], {
        "__s": F.sum(scaled_units("happiness_score", FACT_SCALE)),
        "__n": F.count("happiness_score")})
    # score / (S / n) * 100 = score_units * 100 * n / S_units, exact.
    pct = round_rational(scaled_units("happiness_score", FACT_SCALE) * 100 * F.col("__n"),
                         F.col("__s"), 2)
    return rows.select(F.col("nm_country").alias("country"), "region", "happiness_score",
                       F.when(F.col("happiness_score").isNotNull(), pct)
                       .cast("decimal(16,2)").alias("percent_of_regional_avg"))


def airport_counts(dim_airport: DataFrame, dim_country: DataFrame) -> DataFrame:
    """Airports per country name and per region, for countries with airports."""
    rows = _with_country(dim_airport, dim_country)
    pairs = rows.groupBy("nm_country", "region").agg(F.count(F.lit(1)).alias("__pair"))
    by_country = pairs.groupBy("nm_country").agg(F.sum("__pair").alias("airports_country_count"))
    by_region = pairs.groupBy("region").agg(F.sum("__pair").alias("airports_region_count"))
    return (pairs.join(by_country, "nm_country").join(by_region, "region")
            .select("nm_country", "region",
                    F.col("airports_country_count").cast("bigint").alias("airports_country_count"),
                    F.col("airports_region_count").cast("bigint").alias("airports_region_count")))


# Measures of the stored region aggregate: fact column, its scale, places of the mean,
# name and type of the result.
REGION_MEANS = [
    ("population", 0, 0, "avg_population", "decimal(28,0)"),
    ("happiness_score", FACT_SCALE, 2, "avg_happiness", "decimal(14,2)"),
    ("economy_score", FACT_SCALE, 2, "avg_gdp", "decimal(14,2)"),
    ("freedom_score", FACT_SCALE, 2, "avg_freedom", "decimal(14,2)"),
    ("gov_corruption", FACT_SCALE, 2, "avg_corruption_percept", "decimal(14,2)"),
    ("generosity_score", FACT_SCALE, 4, "avg_generosity", "decimal(14,4)"),
    ("health_score", FACT_SCALE, 2, "avg_life_expectancy", "decimal(14,2)"),
    ("family_score", FACT_SCALE, 2, "avg_family_score", "decimal(14,2)"),
    ("dystopia_compare_score", FACT_SCALE, 2, "avg_dystopia_score", "decimal(14,2)"),
]


def region_sums(fact: DataFrame, dim_country: DataFrame) -> DataFrame:
    """Per region, the exact sum and the number of values of each measure."""
    return _with_country(fact, dim_country, "left").groupBy("region").agg(
        *[F.sum(scaled_units(c, scale)).alias(f"sum_{c}") for c, scale, *_ in REGION_MEANS],
        *[F.count(c).alias(f"count_{c}") for c, *_ in REGION_MEANS])


def add_region_sums(sums: DataFrame) -> DataFrame:
    """Sums of the same region added up."""
    return sums.groupBy("region").agg(*[F.sum(c).cast(t).alias(c) for c, t in sums.dtypes if c != "region"])


def region_means(sums: DataFrame) -> DataFrame:
    """The means that region sums stand for."""
    return sums.select("region", *[
        round_rational(F.col(f"sum_{c}"), F.col(f"count_{c}") * F.lit(10 ** scale).cast(INTEGER), digits).cast(kind).alias(name)
        for c, scale, digits, name, kind in REGION_MEANS])


def region_metrics(fact: DataFrame, dim_country: DataFrame) -> DataFrame:
    """Per-region means of the country fact (the stored region aggregate)."""
    return region_means(region_sums(fact, dim_country))


def country_profile(dim_country: DataFrame, dim_religion: DataFrame, dim_language: DataFrame,
                    dim_organization: DataFrame, dim_sea: DataFrame, dim_airport: DataFrame,
                    fact: DataFrame, weather: DataFrame, year: int = 2015) -> DataFrame:
    """One wide row per country: every dimension reduced to one row per id
    first, then left-joined, so no join multiplies rows."""
    religion = dim_religion.groupBy("id_country").agg(F.min("nm_religion").alias("religion"))
    language = dim_language.groupBy("id_country").agg(F.min("nm_language").alias("language"))
    orgs = dim_organization.groupBy("id_country").agg(
        F.count_distinct("nm_organization").alias("organizations"))
    seas = dim_sea.groupBy("id_country").agg(F.count_distinct("nm_sea").alias("seas"))
    airports = dim_airport.groupBy("id_country").agg(F.count(F.lit(1)).alias("airports"))
    facts = fact.filter(F.col("year") == year).select("id_country", "population", "happiness_score")
    wx = weather.filter(F.col("year") == year).select(
        "id_country", F.col("avg_air_quality").alias("air_quality_2015"),
        F.col("avg_precipitation").alias("precipitation_2015"))
    rows = dim_country
    for side in (religion, language, orgs, seas, airports, facts, wx):
        rows = sorted_join(rows, side, "id_country", "left")
    return rows.select(
        "nm_country", "region", "religion", "language",
        F.coalesce("organizations", F.lit(0)).cast("bigint").alias("organizations"),
        F.coalesce("seas", F.lit(0)).cast("bigint").alias("seas"),
        F.coalesce("airports", F.lit(0)).cast("bigint").alias("airports"),
        "population", "happiness_score", "air_quality_2015", "precipitation_2015")


def organization_sizes(dim_organization: DataFrame) -> DataFrame:
    """Distinct member countries and member rows per organization name."""
    return (dim_organization.groupBy("nm_organization").agg(
        F.count_distinct("id_country").alias("member_countries"),
        F.count(F.lit(1)).alias("member_rows"))
        .orderBy(F.col("member_countries").desc()))


def sea_borders(dim_sea: DataFrame, dim_country: DataFrame) -> DataFrame:
    """Per sea name: distinct bordering countries and their names, merged over
    every document. Pairs are de-duplicated before grouping, so a sea that
    recurs in every document contributes each country once."""
    pairs = _with_country(dim_sea, dim_country).select("nm_sea", "id_country", "nm_country") \
        .distinct()
    return pairs.groupBy("nm_sea").agg(
        F.count_distinct("id_country").alias("country_count"),
        F.sort_array(F.collect_set("nm_country")).alias("countries"))


def organization_region_mix(dim_organization: DataFrame, dim_country: DataFrame) -> DataFrame:
    """Distinct member countries per (organization, region) and per organization."""
    rows = _with_country(dim_organization, dim_country)
    grouped = rows.rollup("nm_organization", "region").agg(
        F.count_distinct("id_country").alias("member_countries"),
        F.grouping_id().alias("__gid"))
    return grouped.filter(F.col("__gid") < 3).select("nm_organization", "region", "member_countries")


def region_weather_summary(weather: DataFrame, dim_country: DataFrame) -> DataFrame:
    """Yearly means (2 places) per region."""
    rows = _with_country(weather, dim_country)
    return (rows.groupBy("region", "year").agg(F.count(F.lit(1)).alias("countries"),
                                                *_weather_means())
            .orderBy("region", "year"))


def approx_air_quality_quantiles(weather: DataFrame, dim_country: DataFrame,
                                 accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of yearly air quality per region
    and year, from mergeable per-partition sketches (no sort of the group)."""
    rows = _with_country(weather, dim_country).filter(F.col("avg_air_quality").isNotNull())
    q = F.percentile_approx("avg_air_quality", [0.5, 0.9], accuracy)
    return rows.groupBy("region", "year").agg(F.count(F.lit(1)).alias("countries"), q.alias("q")) \
        .select("region", "year", "countries",
                F.col("q")[0].cast("decimal(10,4)").alias("p50"),
                F.col("q")[1].cast("decimal(10,4)").alias("p90"))


CORRELATED_MEASURES = [
    "population", "economy_score", "freedom_score", "gov_corruption", "generosity_score",
    "health_score", "family_score", "dystopia_compare_score", "infant_mortality_pct",
    "unemployment_pct", "inflation_pct", "avg_air_quality", "avg_precipitation"]


def happiness_correlations(fact: DataFrame, weather: DataFrame, dim_country: DataFrame,
                           year: int = 2015) -> DataFrame:
    """Pearson correlation (4 places) of the happiness score with every other
    measure, per region and, with a NULL region, over all countries.

    Only countries with both values enter. The correlation is NULL when either
    side does not vary; a region without any pair keeps its row.
    """
    rows = sorted_join(_with_country(fact.filter(F.col("year") == year), dim_country),
                       weather.filter(F.col("year") == year).drop("year"), "id_country", "left")
    long = rows.select("region", F.col("happiness_score").cast("double").alias("score"),
                       *[F.col(m).cast("double").alias(m) for m in CORRELATED_MEASURES]) \
        .unpivot(["region", "score"], CORRELATED_MEASURES, "measure", "value")
    paired = F.col("score").isNotNull() & F.col("value").isNotNull()
    x, y = F.when(paired, F.col("score")), F.when(paired, F.col("value"))
    varies = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return long.groupingSets([["region", "measure"], ["measure"]], "region", "measure").agg(
        F.count(x).alias("countries"),
        F.when(varies, F.round(F.corr(x, y), 4)).cast("decimal(5,4)").alias("correlation"))


def _slope(measure: str, scale: int) -> Column:
    """Aggregate: exact least-squares slope of ``measure`` over the years (4
    places). NULL with fewer than two years."""
    # Years are counted from 2000 to keep the sums short; this moves no slope.
    x = F.when(F.col(measure).isNotNull(), F.col("year") - 2000).cast(INTEGER)
    y = scaled_units(measure, scale)
    n = F.count(measure).cast(INTEGER)
    return round_rational(n * F.sum(x * y) - F.sum(x) * F.sum(y),
                          (n * F.sum(x * x) - F.sum(x) * F.sum(x)) * F.lit(10 ** scale), 4)


def weather_trends(weather: DataFrame, dim_country: DataFrame) -> DataFrame:
    """Mean change per year of air quality and precipitation of each country,
    with the number of years behind it. Missing years are left out."""
    trends = weather.groupBy("id_country").agg(
        F.count("avg_air_quality").alias("air_years"),
        _slope("avg_air_quality", FACT_SCALE).cast("decimal(24,4)").alias("air_trend"),
        F.count("avg_precipitation").alias("rain_years"),
        _slope("avg_precipitation", RAIN_SCALE).cast("decimal(24,4)").alias("rain_trend"))
    return _with_country(trends, dim_country).select(
        "nm_country", "region", "air_years", "air_trend", "rain_years", "rain_trend")


def population_density(fact: DataFrame, dim_country: DataFrame, latest: DataFrame,
                       year: int = 2015) -> DataFrame:
    """Inhabitants per square kilometre (2 places) of every surveyed country.

    ``latest`` holds the last fetched value per country, indicator and year.
    Countries without a population or an area stay, with a NULL density.
    """
    areas = latest.filter((F.col("indicator_id") == SURFACE_AREA) & (F.col("year") == year)).select(
        "nm_country", F.col("value").alias("area_km2"))
    rows = _with_country(fact.filter(F.col("year") == year), dim_country).join(areas, "nm_country", "left")
    density = round_rational(F.col("population").cast(INTEGER) * F.lit(10 ** AREA_SCALE),
                             scaled_units(F.col("area_km2").cast(WIDE), AREA_SCALE), 2)
    return rows.select("nm_country", "region", "population", "area_km2",
                       density.cast("decimal(24,2)").alias("density"))
