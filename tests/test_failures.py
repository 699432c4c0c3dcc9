"""Failed loads publish nothing; reruns, views and the stored aggregate behave."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from conftest import GEO_XML, SURVEY_CSV, write_feeds
from starhouse import jobs
from starhouse.plans.warehouse import Build, LoadError, Warehouse, current_warehouse


def _folder():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/feeds"


def test_blank_rank_fails_staging(spark):
    # Made-up survey with a blank rank on the second record.
    bad = SURVEY_CSV.replace("borduria ,North,2,", "borduria ,North,,")
    feeds = write_feeds(spark, _folder(), survey_files=[("happiness2015.csv", bad)])
    with pytest.raises(LoadError):
        jobs.stage_survey_csv(spark, feeds)
    assert Warehouse.for_feeds(spark, feeds).manifest() is None


def test_non_numeric_score_fails_staging(spark):
    bad = SURVEY_CSV.replace("Dorne,North,4,5.0,", "Dorne,North,4,five,")
    feeds = write_feeds(spark, _folder(), survey_files=[("happiness2015.csv", bad)])
    with pytest.raises(LoadError):
        jobs.stage_survey_csv(spark, feeds)


def test_malformed_xml_fails_and_keeps_previous(spark):
    feeds = write_feeds(spark, _folder())
    first = jobs.stage_geo_xml(spark, feeds)
    assert first.count() == 1
    wh = Warehouse.for_feeds(spark, feeds)
    before = wh.manifest()
    # Made-up corrupted document: an unclosed tag.
    broken = GEO_XML.replace("<name>Dorne</name>", "<name>Dorne")
    feeds_bad = write_feeds(spark, _folder(), documents=[("mondial.xml", broken)])
    with pytest.raises(LoadError):
        jobs.stage_geo_xml(spark, feeds_bad)
    assert Warehouse.for_feeds(spark, feeds_bad).manifest() is None
    assert wh.manifest() == before


def test_repeated_survey_country_fails_fact_key(spark):
    dup = SURVEY_CSV + "ALAND,North,6,6.0,0.07,0.2,0.3,0.2,0.1,0.1,0.1,1.5\n"
    feeds = write_feeds(spark, _folder(), survey_files=[("happiness2015.csv", dup)])
    with pytest.raises(LoadError, match="ft_country_metrics"):
        jobs.load_ft_country_metrics(spark, feeds)


def test_overlong_region_fails_width(spark):
    wide = SURVEY_CSV.replace("Aland,North,", "Aland," + "R" * 61 + ",")
    feeds = write_feeds(spark, _folder(), survey_files=[("happiness2015.csv", wide)])
    with pytest.raises(LoadError, match="width"):
        jobs.load_dim_country(spark, feeds)


def test_rerun_after_stopped_build(spark, golden):
    wh = current_warehouse(spark, golden)
    clean = {r.table_name: r.row_count for r in jobs.load_row_counts(spark, golden).collect()}
    stopped = Build(wh, golden)
    stopped.get("stg_happiness")
    stopped.get("dim_country")  # the run stops here: written but never published
    assert stopped.run_id in wh.abandoned_runs()
    counts = {r.table_name: r.row_count for r in jobs.rerun_after_failure(spark, golden).collect()}
    assert counts == clean
    assert stopped.run_id not in wh.manifest()["tables"]["dim_country"]


def test_stored_aggregate_stays_until_refresh_and_view_follows(spark):
    feeds = write_feeds(spark, _folder())
    wh = current_warehouse(spark, feeds)
    stored = {r.region: r.avg_happiness for r in wh.table("mv_region_metrics").collect()}
    assert str(stored["South"]) == "7.00"
    facts = wh.table("ft_country_metrics")
    changed = facts.withColumn("happiness_score", (F.col("happiness_score") + 1)
                               .cast("decimal(10,4)"))
    build = Build(wh, feeds)
    build._store("ft_country_metrics", changed)
    wh.publish(build.run_id, {"ft_country_metrics": build.paths["ft_country_metrics"]},
               wh.manifest()["fingerprints"]["ft_country_metrics"])
    still = {r.region: r.avg_happiness for r in wh.table("mv_region_metrics").collect()}
    assert still == stored
    view = spark.table(f"{wh.database}.vw_country_metrics")
    assert {r.country_name: str(r.happiness_score) for r in view.collect()}["Brazil"] == "8.0000"
    refreshed = {r.region: r.avg_happiness
                 for r in jobs.refresh_region_metrics(spark, feeds).collect()}
    assert str(refreshed["South"]) == "8.00"
