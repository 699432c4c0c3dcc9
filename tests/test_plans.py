"""Physical plans: no nested-loop joins, and the hot-key reduction happens
before the shuffle."""

from __future__ import annotations

import pytest

from starhouse import jobs
from starhouse.operators.checks import check_foreign_key, check_precision, check_widths
from starhouse.plans import loads
from starhouse.plans.warehouse import STAR_LOAD_ORDER, Build, current_warehouse, publish_checked
from starhouse.sources import landed, survey

REPORTS = ["region_happiness", "region_religion_rank", "imputed_economics", "weather_rollup",
           "happiness_ranks", "happiness_vs_region", "airport_counts", "country_profile",
           "sea_borders", "organization_region_mix", "indicator_coverage", "conflicting_readings",
           "latest_indicator_values", "unresolved_member_codes", "membership_leaderboard"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", REPORTS)
def test_reports_have_no_nested_loop_join(spark, golden, name):
    plan = _plan(getattr(jobs, name)(spark, golden))
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_token_join_is_an_equi_join(spark, golden):
    wh = current_warehouse(spark, golden)
    pairs = loads._token_pairs(wh.table("geo_organization"),
                               loads.token_list(loads.F.array_join("member_lists", " ")),
                               "nm_organization",
                               loads.country_ids_by_code(wh.table("geo_country"),
                                                         wh.table("dim_country")))
    plan = _plan(pairs)
    assert "NestedLoopJoin" not in plan and ("HashJoin" in plan or "SortMergeJoin" in plan)


def test_weather_readings_reduced_before_join(spark, golden):
    wh = current_warehouse(spark, golden)
    df = loads.load_ft_weather_metrics(wh.table("indicator_records"), wh.table("dim_country"))
    text = df._jdf.queryExecution().optimizedPlan().toString()
    # The aggregate on (name_key, year) sits below the join with the dimension.
    join_at = text.find("Join")
    assert join_at >= 0 and "Aggregate [name_key" in text[join_at:]


def test_scan_prunes_columns(spark, golden):
    wh = current_warehouse(spark, golden)
    plan = _plan(wh.table("indicator_records").select("country_name").filter("date = '2015'"))
    assert "ReadSchema: struct<country_name:string,date:string>" in plan
    assert "PushedFilters: [IsNotNull(date), EqualTo(date,2015)]" in plan


def test_growing_tables_are_not_gathered_in_the_driver(spark, golden):
    """However small the files are, countries are joined without broadcasting them."""
    wh = current_warehouse(spark, golden)
    countries, dim = wh.table("geo_country"), wh.table("dim_country")
    plans = [loads.country_ids_by_code(countries, dim), loads.load_dim_religion(countries, dim),
             loads.load_ft_country_metrics(wh.table("stg_happiness"), countries, dim),
             check_foreign_key(wh.table("dim_sea"), dim, "dim_sea", "id_country"),
             jobs.region_happiness(spark, golden), jobs.country_year_panel(spark, golden),
             jobs.indicator_coverage(spark, golden), jobs.country_profile(spark, golden)]
    for df in plans:
        text = _plan(df)
        assert "SortMergeJoin" in text
        for line in text.splitlines():
            assert "BroadcastHashJoin [id_country" not in line and "BroadcastHashJoin [name_key" not in line


@pytest.mark.parametrize("name", ["travel_steps", "suggest_feed_names"])
def test_codes_and_words_are_not_gathered_in_the_driver(spark, golden, name):
    text = _plan(getattr(jobs, name)(spark, golden))
    assert "SortMergeJoin" in text and "BroadcastHashJoin" not in text


def test_survey_names_are_not_gathered_in_the_driver(spark, golden):
    text = _plan(jobs.survey_quality_report(spark, golden))
    assert "SortMergeJoin [name_key" in text and "BroadcastHashJoin [name_key" not in text


def test_survey_lines_are_not_gathered_in_the_driver(spark, golden):
    text = _plan(survey.csv_records(landed.survey_lines(spark, golden)))
    assert "SortMergeJoin [file_path" in text and "BroadcastHashJoin" not in text


def test_values_are_checked_in_one_pass(spark, golden):
    wh = current_warehouse(spark, golden)
    fact, dim = wh.table("ft_country_metrics"), wh.table("dim_country")
    for violations in [check_precision(fact, "fact", {"happiness_score": (10, 4), "inflation_pct": (10, 4)}),
                       check_widths(dim, "dim", {"nm_country": 120, "region": 60})]:
        assert _plan(violations).count("FileScan") == 1


def test_a_build_checks_its_star_one_table_at_a_time(spark, golden, monkeypatch):
    build = Build(current_warehouse(spark, golden), golden, reuse=True)
    checked = []
    monkeypatch.setattr(build, "_fail_if_any", lambda violations, what: checked.append(
        {file.rsplit("/", 2)[-2] for file in violations.inputFiles()}))
    monkeypatch.setattr(build, "publish", lambda *args, **kwargs: None)
    publish_checked(build)
    assert set().union(*checked) == set(STAR_LOAD_ORDER)
    assert all(len(tables - {"dim_country"}) <= 1 for tables in checked)
