"""Runnable jobs: one function per warehouse job or report.

Every job takes the session and a landing folder (holding
``geo_documents``, ``indicator_pages`` and ``survey_lines``) and returns a
DataFrame. Load and staging jobs build and publish their tables; reports
read the published warehouse of that landing folder, building it first when
it is missing or older than the landed files.
"""

from __future__ import annotations

import datetime as _dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .functions.text import blank_to_null
from .plans import appends, changes, geography, history, name_suggestions, regression
from .plans import feed_reports as fr
from .plans import reports as rp
from .plans.warehouse import (ALL_TABLES, ELEMENTS_TABLE, REGION_METRICS, Build, Warehouse, build_warehouse,
                              current_warehouse, earlier_warehouse, star_violations, STAR_LOAD_ORDER)
from .sources import elements, indicators, landed, survey

log = logging.getLogger(__name__)

# The time that the earlier feed tables of a landing folder are from.
EARLIER_AS_OF = "2024-07-01"


def _publish_one(spark: SparkSession, feeds_dir: str, name: str,
                 load_time: _dt.datetime | None = None) -> DataFrame:
    """Rebuild ``name`` in a new run and publish it. Upstream tables already
    published from the same landed files are reused; missing or stale ones
    are rebuilt in the same run and published with it."""
    wh = Warehouse.for_feeds(spark, feeds_dir)
    build = Build(wh, feeds_dir, load_time, reuse=True, rebuild=(name,))
    build.publish([name])
    return wh.table(name)


def _t(spark: SparkSession, feeds_dir: str, name: str) -> DataFrame:
    return current_warehouse(spark, feeds_dir).table(name)


# --- staging and shredding --------------------------------------------------

def stage_survey_csv(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Parse the survey CSV files by header name into stg_happiness."""
    df = _publish_one(spark, feeds_dir, "stg_happiness")
    log.info("staged %d survey rows", df.count())
    return df


def stage_indicator_json(spark: SparkSession, feeds_dir: str,
                         load_time: _dt.datetime | None = None) -> DataFrame:
    """Stage every indicator page element into stg_world_bank."""
    return _publish_one(spark, feeds_dir, "stg_world_bank", load_time)


def stage_geo_xml(spark: SparkSession, feeds_dir: str,
                  load_time: _dt.datetime | None = None) -> DataFrame:
    """Clean, prune and stage every XML document into stg_mondial_xml."""
    return _publish_one(spark, feeds_dir, "stg_mondial_xml", load_time)


def shred_geo_entities(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Parse every XML document once into country, organization, sea and
    airport tables; returns the country table."""
    wh = Warehouse.for_feeds(spark, feeds_dir)
    entities = ("geo_parsed", "geo_country", "geo_organization", "geo_sea", "geo_airport")
    build = Build(wh, feeds_dir, reuse=True, rebuild=entities)
    build.publish(list(entities[1:]))
    return wh.table("geo_country").select(
        "fonte", "position", "car_code", "memberships", "names", "populations",
        "infant_mortality", "inflation", "unemployment", "governments", "religions", "languages")


def shred_indicator_records(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Parse every indicator page once into a typed records table."""
    return _publish_one(spark, feeds_dir, "indicator_records").select(
        "page_id", "record_pos", "fetched_at", "source", "indicator_id", "country_id",
        "country_name", "date", "value_text", "value")


def json_record_kv(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Every key and value of every indicator record, as a long table, from
    the stored parse of the pages."""
    return indicators.record_entries(_t(spark, feeds_dir, "pages_parsed"))


def xml_document_profile(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Kept entity counts, size and line count of each pruned document: the
    counts come from the stored parse, the size and lines from the staged
    pruned text."""
    wh = current_warehouse(spark, feeds_dir)
    return fr.xml_document_profile(wh.table("stg_mondial_xml"), wh.table("geo_parsed"))


# --- star loads -------------------------------------------------------------

def load_dim_country(spark, feeds_dir):
    """Countries of the XML feed with their survey region, keyed."""
    return _publish_one(spark, feeds_dir, "dim_country")


def load_dim_religion(spark, feeds_dir):
    """First listed religion per country."""
    return _publish_one(spark, feeds_dir, "dim_religion")


def load_dim_language(spark, feeds_dir):
    """First listed language per country."""
    return _publish_one(spark, feeds_dir, "dim_language")


def load_dim_organization(spark, feeds_dir):
    """Organization and member-country pairs, one key per pair."""
    return _publish_one(spark, feeds_dir, "dim_organization")


def load_dim_sea(spark, feeds_dir):
    """Sea and bordering-country pairs, one key per pair."""
    return _publish_one(spark, feeds_dir, "dim_sea")


def load_dim_airport(spark, feeds_dir):
    """Named airports of known countries, one key per airport element."""
    return _publish_one(spark, feeds_dir, "dim_airport")


def load_dim_city(spark, feeds_dir):
    """Cities of known countries; shown with the country's name and region."""
    cities = _publish_one(spark, feeds_dir, "dim_city")
    return cities.join(Warehouse.for_feeds(spark, feeds_dir).table("dim_country"), "id_country").select(
        "id_city", "nm_country", "region", "nm_province", "nm_city", "population")


def load_ft_weather_metrics(spark, feeds_dir):
    """Largest yearly air-quality and precipitation readings per country."""
    return _publish_one(spark, feeds_dir, "ft_weather_metrics")


def load_ft_country_metrics(spark, feeds_dir):
    """2015 survey scores with population and rates from the XML country."""
    return _publish_one(spark, feeds_dir, "ft_country_metrics")


def build_all(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Stage, load, validate and publish the whole warehouse at once; returns
    the row count of every warehouse table."""
    wh = build_warehouse(spark, feeds_dir)
    return _row_counts(wh)


def rerun_after_failure(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Restart a stopped build: output of stopped runs is never referenced by
    a manifest, so it is listed, left aside and never read; a fresh run then
    publishes everything together."""
    wh = Warehouse.for_feeds(spark, feeds_dir)
    for run in wh.abandoned_runs():
        log.warning("setting aside output of stopped build %s", run)
    build_warehouse(spark, feeds_dir, warehouse=wh)
    return _row_counts(wh)


def rebuild_diff(spark: SparkSession, feeds_dir: str, as_of: str = EARLIER_AS_OF) -> DataFrame:
    """Rows unchanged, changed, added and removed per table between the build of the
    earlier feeds and the current one, to look at before readers are switched. Both
    are warehouses of their own and stay as they are."""
    return changes.compare_warehouses(earlier_warehouse(spark, feeds_dir, as_of),
                                      current_warehouse(spark, feeds_dir))


def apply_feed_changes(spark: SparkSession, feeds_dir: str, as_of: str = EARLIER_AS_OF) -> DataFrame:
    """Update a warehouse that was built from the earlier feeds, parsing only files that
    changed since; returns its countries and which are new. The updated warehouse starts out
    sharing the earlier build's stored tables, which stay for their own readers."""
    wh = Warehouse.for_feeds(spark, feeds_dir, "updated")
    if wh.manifest() is None:
        built = earlier_warehouse(spark, feeds_dir, as_of).manifest()
        wh.publish(built["run"], built["tables"], built["fingerprints"]["dim_country"])
    changes.apply_changes(wh, feeds_dir)
    return changes.updated_countries(wh)


def _with_survey(spark: SparkSession, feeds_dir: str, year: int) -> Warehouse:
    """A warehouse that starts from the current one and also holds the kept earlier survey as
    that of ``year``. Readers of the current warehouse go on seeing one survey."""
    wh = Warehouse.for_feeds(spark, feeds_dir, "surveys")
    appends.follow(wh, current_warehouse(spark, feeds_dir))
    lines = landed.survey_lines(spark, feeds_dir, landed.earlier_state(EARLIER_AS_OF))
    appends.append_survey(wh, lines, wh.table("geo_country"), year)
    return wh


def append_survey_year(spark: SparkSession, feeds_dir: str, year: int = 2014) -> DataFrame:
    """Add the survey of another year to the stored country fact, all of it or nothing; returns
    the fact of all years. Running it again adds nothing."""
    return appends.fact_with_countries(_with_survey(spark, feeds_dir, year))


def maintain_region_metrics(spark: SparkSession, feeds_dir: str, year: int = 2014) -> DataFrame:
    """Region means over all stored survey years, brought up to date by reading only the rows
    appended since they were last stored."""
    wh = _with_survey(spark, feeds_dir, year)
    appends.update_region_metrics(wh)
    return wh.table(REGION_METRICS)


def country_history(spark: SparkSession, feeds_dir: str, as_of: str = EARLIER_AS_OF, now: str = "2025-01-01") -> DataFrame:
    """Every state of each country in the build of the earlier feeds and in the current one,
    with the dates it was valid."""
    wh = Warehouse.for_feeds(spark, feeds_dir, "history")
    history.record_builds(wh, [(as_of, earlier_warehouse(spark, feeds_dir, as_of)), (now, current_warehouse(spark, feeds_dir))])
    return wh.table(history.COUNTRY_HISTORY)


def _row_counts(wh: Warehouse) -> DataFrame:
    frames = [wh.table(n).select(F.lit(n).alias("table_name")) for n in ALL_TABLES]
    union = frames[0]
    for f in frames[1:]:
        union = union.unionByName(f)
    return union.groupBy("table_name").agg(F.count(F.lit(1)).alias("row_count"))


def load_row_counts(spark, feeds_dir):
    """Every warehouse table with its row count."""
    return _row_counts(current_warehouse(spark, feeds_dir))


def validate_star_integrity(spark, feeds_dir):
    """Key, foreign-key, required-column and width violations of the star."""
    wh = current_warehouse(spark, feeds_dir)
    return star_violations({n: wh.table(n) for n in STAR_LOAD_ORDER})


def country_metrics_view(spark, feeds_dir):
    """The named view of the country fact with country names."""
    wh = current_warehouse(spark, feeds_dir)
    return spark.table(f"{wh.database}.vw_country_metrics")


def refresh_region_metrics(spark, feeds_dir):
    """Recompute the stored per-region aggregate from the current facts."""
    wh = current_warehouse(spark, feeds_dir)
    build = Build(wh, feeds_dir)
    fresh = rp.region_metrics(wh.table("ft_country_metrics"), wh.table("dim_country"))
    build._store(REGION_METRICS, fresh)
    wh.publish(build.run_id, {REGION_METRICS: build.paths[REGION_METRICS]},
               wh.manifest()["fingerprints"].get("ft_country_metrics", ""))
    return wh.table(REGION_METRICS)


def stored_region_metrics(spark, feeds_dir):
    """The stored per-region aggregate as last built or refreshed. Nothing is built or listed
    for it, whatever has landed since, unless no warehouse was ever published."""
    wh = Warehouse.for_feeds(spark, feeds_dir)
    return (wh if wh.has(REGION_METRICS) else current_warehouse(spark, feeds_dir)).table(REGION_METRICS)


# --- star reports -----------------------------------------------------------

def _star(spark, feeds_dir, *names):
    wh = current_warehouse(spark, feeds_dir)
    return [wh.table(n) for n in names]


def region_happiness(spark, feeds_dir):
    return rp.region_happiness(*_star(spark, feeds_dir, "ft_country_metrics", "dim_country"))


def region_unemployment_inflation(spark, feeds_dir):
    return rp.region_unemployment_inflation(
        *_star(spark, feeds_dir, "ft_country_metrics", "dim_country"))


def region_religion_rank(spark, feeds_dir):
    return rp.region_religion_rank(*_star(spark, feeds_dir, "dim_religion", "dim_country"))


def countries_without_region(spark, feeds_dir):
    return rp.countries_without_region(*_star(spark, feeds_dir, "dim_country", "dim_religion"))


def happiness_bands(spark, feeds_dir):
    return rp.happiness_bands(*_star(spark, feeds_dir, "ft_country_metrics", "dim_country"))


def imputed_economics(spark, feeds_dir):
    return rp.imputed_economics(*_star(spark, feeds_dir, "ft_country_metrics", "dim_country"))


def weather_rollup(spark, feeds_dir):
    return rp.weather_rollup(*_star(spark, feeds_dir, "ft_weather_metrics", "dim_country"))


def weather_cube(spark, feeds_dir):
    return rp.weather_cube(*_star(spark, feeds_dir, "ft_weather_metrics", "dim_country"))


def happiness_ranks(spark, feeds_dir):
    return rp.happiness_ranks(*_star(spark, feeds_dir, "ft_country_metrics", "dim_country"))


def happiness_vs_region(spark, feeds_dir):
    return rp.happiness_vs_region(*_star(spark, feeds_dir, "ft_country_metrics", "dim_country"))


def airport_counts(spark, feeds_dir):
    return rp.airport_counts(*_star(spark, feeds_dir, "dim_airport", "dim_country"))


def country_profile(spark, feeds_dir):
    return rp.country_profile(*_star(
        spark, feeds_dir, "dim_country", "dim_religion", "dim_language", "dim_organization",
        "dim_sea", "dim_airport", "ft_country_metrics", "ft_weather_metrics"))


def organization_sizes(spark, feeds_dir):
    return rp.organization_sizes(*_star(spark, feeds_dir, "dim_organization"))


def sea_borders(spark, feeds_dir):
    return rp.sea_borders(*_star(spark, feeds_dir, "dim_sea", "dim_country"))


def organization_region_mix(spark, feeds_dir):
    return rp.organization_region_mix(*_star(spark, feeds_dir, "dim_organization", "dim_country"))


def region_weather_summary(spark, feeds_dir):
    return rp.region_weather_summary(*_star(spark, feeds_dir, "ft_weather_metrics", "dim_country"))


def approx_air_quality_quantiles(spark, feeds_dir):
    return rp.approx_air_quality_quantiles(
        *_star(spark, feeds_dir, "ft_weather_metrics", "dim_country"))


def happiness_correlations(spark, feeds_dir):
    return rp.happiness_correlations(
        *_star(spark, feeds_dir, "ft_country_metrics", "ft_weather_metrics", "dim_country"))


def country_year_panel(spark, feeds_dir):
    return fr.country_year_panel(*_star(spark, feeds_dir, "dim_country", ELEMENTS_TABLE, "ft_weather_metrics", "ft_country_metrics"))


def happiness_factors(spark, feeds_dir):
    return regression.happiness_factors(*_star(spark, feeds_dir, "ft_country_metrics"))


def weather_trends(spark, feeds_dir):
    return rp.weather_trends(*_star(spark, feeds_dir, "ft_weather_metrics", "dim_country"))


def population_density(spark, feeds_dir):
    fact, dim, records = _star(spark, feeds_dir, "ft_country_metrics", "dim_country", "indicator_records")
    return rp.population_density(fact, dim, fr.latest_indicator_values(records, dim))


# --- feed reports -----------------------------------------------------------

def _countries_at_any_depth(spark, feeds_dir):
    return elements.countries_at_any_depth(_t(spark, feeds_dir, ELEMENTS_TABLE))


def xml_members_of(spark, feeds_dir, org: str = fr.DEFAULT_ORG):
    return fr.xml_members_of(_countries_at_any_depth(spark, feeds_dir), org)


def xml_membership_rank(spark, feeds_dir, org: str = fr.DEFAULT_ORG, country: str = "Meridia"):
    return fr.xml_membership_rank(_countries_at_any_depth(spark, feeds_dir), org, country)


def membership_leaderboard(spark, feeds_dir, org: str = fr.DEFAULT_ORG):
    return fr.membership_leaderboard(_countries_at_any_depth(spark, feeds_dir), org)


def xml_high_unemployment(spark, feeds_dir, above: float = 20):
    return fr.xml_high_unemployment(_countries_at_any_depth(spark, feeds_dir), above)


def xml_country_export(spark, feeds_dir, n: int = 5):
    return fr.xml_country_export(_t(spark, feeds_dir, "geo_parsed"), n)


def staged_airports(spark, feeds_dir):
    return fr.staged_airports(_t(spark, feeds_dir, "geo_airport"))


def nearest_airports(spark, feeds_dir, k: int = 3):
    return geography.nearest_airports(_t(spark, feeds_dir, "geo_airport"), k)


def travel_steps(spark, feeds_dir, start: str = "MR"):
    return geography.travel_steps(*_star(spark, feeds_dir, "geo_country", "geo_sea"), start)


def unresolved_member_codes(spark, feeds_dir):
    wh = current_warehouse(spark, feeds_dir)
    return fr.unresolved_member_codes(wh.table("geo_organization"), wh.table("geo_sea"),
                                      wh.table("geo_airport"), wh.table("geo_country"))


def duplicate_country_names(spark, feeds_dir):
    wh = current_warehouse(spark, feeds_dir)
    return fr.duplicate_country_names(wh.table("geo_country"), wh.table("stg_happiness"))


def json_poor_air_quality(spark, feeds_dir, year: str = "2015", above: float = 100):
    return fr.json_poor_air_quality(_t(spark, feeds_dir, "indicator_records"), year, above) \
        .select("country_name", "air_quality_round", "year")


def json_mean_precipitation(spark, feeds_dir, first: int = 2005, last: int = 2015):
    return fr.json_mean_precipitation(_t(spark, feeds_dir, "indicator_records"), first, last)


def indicator_coverage(spark, feeds_dir):
    return fr.indicator_coverage(*_star(spark, feeds_dir, "indicator_records", "dim_country"))


def conflicting_readings(spark, feeds_dir):
    return fr.conflicting_readings(*_star(spark, feeds_dir, "indicator_records", "dim_country"))


def latest_indicator_values(spark, feeds_dir):
    return fr.latest_indicator_values(*_star(spark, feeds_dir, "indicator_records", "dim_country"))


def approx_distinct_names(spark, feeds_dir):
    return fr.approx_distinct_names(_t(spark, feeds_dir, "indicator_records"))


def indicator_page_profile(spark, feeds_dir):
    return fr.indicator_page_profile(indicators.page_shapes(_t(spark, feeds_dir, "pages_parsed")))


def unmatched_feed_names(spark, feeds_dir):
    return fr.unmatched_feed_names(*_star(spark, feeds_dir, "stg_happiness", "indicator_records",
                                          "dim_country"))


def resolve_alternative_names(spark, feeds_dir):
    return fr.resolve_alternative_names(unmatched_feed_names(spark, feeds_dir),
                                        _t(spark, feeds_dir, "geo_country"))


def suggest_feed_names(spark, feeds_dir):
    return name_suggestions.suggest_feed_names(unmatched_feed_names(spark, feeds_dir),
                                               _t(spark, feeds_dir, "dim_country"))


def indicator_revisions(spark, feeds_dir):
    return fr.indicator_revisions(*_star(spark, feeds_dir, "pages_parsed", "indicator_records"))


def survey_quality_report(spark, feeds_dir):
    lines = landed.survey_lines(spark, feeds_dir)
    names = survey.raw_survey_fields(lines).select(
        "file_path", blank_to_null("country_name").alias("country_name"))
    return fr.survey_quality_report(survey.survey_file_profile(lines), names,
                                    _t(spark, feeds_dir, "dim_country"))


def predict_missing_happiness(spark, feeds_dir):
    """Estimated happiness for countries the survey does not cover."""
    from .plans.prediction import predict_missing_happiness as predict
    return predict(*_star(spark, feeds_dir, "geo_country", "dim_country", "ft_country_metrics",
                          "ft_weather_metrics"))


# --- staged survey inspection -----------------------------------------------

def staged_by_rank(spark, feeds_dir):
    return _t(spark, feeds_dir, "stg_happiness").orderBy("rank_geral")


def staged_above_score(spark, feeds_dir, above: float = 6.1):
    staged = _t(spark, feeds_dir, "stg_happiness")
    return (staged.filter(F.col("happiness_score") > F.lit(above).cast("decimal(38,18)"))
            .orderBy("rank_geral").select("country_name"))
