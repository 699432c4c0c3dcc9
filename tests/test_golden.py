"""End-to-end results on the hand-written landing folder, from raw feeds to reports."""

from __future__ import annotations

from decimal import Decimal as D

import pytest

from conftest import rows
from starhouse import jobs
from starhouse.plans.warehouse import current_warehouse


@pytest.fixture(scope="module")
def wh(spark, golden):
    return current_warehouse(spark, golden)


def _ids(wh):
    return {r["id_country"]: r["nm_country"] for r in wh.table("dim_country").collect()}


def test_staging_counts(spark, golden):
    assert jobs.stage_indicator_json(spark, golden).count() == 4
    staged = jobs.stage_survey_csv(spark, golden)
    assert staged.count() == 5
    assert rows(staged.filter("rank_geral = 2"), "country_name") == [("borduria",)]


def test_document_profile(spark, golden):
    r = jobs.xml_document_profile(spark, golden).collect()[0]
    assert (r.countries, r.organizations, r.seas, r.airports) == (6, 2, 1, 4)


def test_dim_country(spark, golden, wh):
    dim = jobs.load_dim_country(spark, golden)
    assert rows(dim, "region", "nm_country") == [
        ("N/A", "Elbonia"), ("N/A", "Freedonia"), ("North", "Aland"), ("North", "Borduria"),
        ("North", "Dorne"), ("South", "Brazil")]
    ids = [r.id_country for r in dim.collect()]
    assert sorted(ids) == list(range(1, 7))


def test_religion_language(wh):
    names = _ids(wh)
    rel = {(names[r.id_country], r.nm_religion) for r in wh.table("dim_religion").collect()}
    assert rel == {("Aland", "Sun"), ("Borduria", "Sun"), ("Brazil", "Moon"), ("Dorne", "Moon"),
                   ("Elbonia", "Star")}
    lang = {(names[r.id_country], r.nm_language) for r in wh.table("dim_language").collect()}
    assert lang == {("Aland", "Alish")}


def test_token_dimensions(wh):
    names = _ids(wh)
    orgs = sorted((r.nm_organization, names[r.id_country]) for r in wh.table("dim_organization").collect())
    assert orgs == [("Pact", "Aland"), ("Pact", "Brazil")]
    seas = sorted((r.nm_sea, names[r.id_country]) for r in wh.table("dim_sea").collect())
    assert seas == [("Grey Sea", "Brazil"), ("Grey Sea", "Dorne")]
    airports = sorted(names[r.id_country] for r in wh.table("dim_airport").collect())
    assert airports == ["Aland", "Aland", "Borduria"]
    for table, key in (("dim_organization", "id_organization"), ("dim_sea", "id_sea"),
                       ("dim_airport", "id_airport")):
        ids = [r[key] for r in wh.table(table).collect()]
        assert len(set(ids)) == len(ids) and min(ids) >= 1


def test_weather_fact(wh):
    names = _ids(wh)
    got = sorted((names[r.id_country], r.year, r.avg_air_quality, r.avg_precipitation)
                 for r in wh.table("ft_weather_metrics").collect())
    assert got == [("Aland", 2004, None, D("99.0000000000")),
                   ("Aland", 2005, None, D("501.0000000000")),
                   ("Aland", 2015, D("100.0040"), D("600.0000000000")),
                   ("Brazil", 2015, D("100.0050"), D("1700.5000000000"))]


def test_country_fact(wh):
    names = _ids(wh)
    facts = {names[r.id_country]: r for r in wh.table("ft_country_metrics").collect()}
    assert {k: v.population for k, v in facts.items()} == {
        "Aland": 100, "Borduria": 300, "Brazil": 500, "Dorne": 50}
    assert facts["Aland"].economy_score == D("1.2350")
    assert facts["Aland"].dystopia_compare_score == D("2.5174")
    assert facts["Brazil"].generosity_score is None
    assert all(v.year == 2015 for v in facts.values())


def test_region_reports(spark, golden, wh):
    assert [tuple(r) for r in jobs.region_happiness(spark, golden).collect()] == [
        ("South", D("7.000"), 1), ("North", D("6.500"), 3)]
    assert [tuple(r) for r in jobs.region_unemployment_inflation(spark, golden).collect()] == [
        ("South", D("20.00"), D("0.00"), 1, 0, 1), ("North", D("10.00"), D("1.00"), 3, 1, 1)]
    assert [tuple(r) for r in jobs.region_religion_rank(spark, golden).collect()] == [
        ("N/A", "Star", 1, 1), ("North", "Moon", 1, 2), ("North", "Sun", 2, 1),
        ("South", "Moon", 1, 1)]
    assert [tuple(r) for r in jobs.countries_without_region(spark, golden).collect()] == [
        ("Elbonia", "N/A", "Star")]


def test_bands_imputation_ranks(spark, golden, wh):
    bands = {r.country: r.happiness_level for r in jobs.happiness_bands(spark, golden).collect()}
    assert bands == {"Aland": "Happy", "Borduria": "Medium", "Brazil": "Medium", "Dorne": "Unhappy"}
    imp = {r.country: r for r in jobs.imputed_economics(spark, golden).collect()}
    assert imp["Borduria"].unemployment_pct == D("15.000") and imp["Borduria"].unemployment_was_null == 1
    assert imp["Dorne"].inflation_pct == D("1.500") and imp["Dorne"].inflation_was_null == 1
    assert imp["Brazil"].inflation_pct is None and imp["Brazil"].inflation_was_null == 1
    ranks = {r.country: (r.regional_rank, r.global_rank)
             for r in jobs.happiness_ranks(spark, golden).collect()}
    assert ranks == {"Aland": (1, 1), "Borduria": (2, 2), "Brazil": (1, 2), "Dorne": (3, 4)}
    pct = {r.country: r.percent_of_regional_avg
           for r in jobs.happiness_vs_region(spark, golden).collect()}
    assert pct == {"Aland": D("115.38"), "Borduria": D("107.69"), "Dorne": D("76.92"),
                   "Brazil": D("100.00")}


def test_weather_grouping_sets(spark, golden, wh):
    roll = {(r.country, r.region): (r.avg_air_quality, r.avg_precipitation)
            for r in jobs.weather_rollup(spark, golden).collect()}
    assert len(roll) == 5
    assert roll[("Aland", "North")] == (D("100.00"), D("400.00"))
    assert roll[("Brazil", None)] == (D("100.01"), D("1700.50"))
    assert roll[(None, None)] == (D("100.00"), D("725.13"))
    assert jobs.weather_cube(spark, golden).count() == 7


def test_airports_and_metrics(spark, golden, wh):
    assert rows(jobs.airport_counts(spark, golden), "nm_country", "airports_country_count",
                "airports_region_count") == [("Aland", 2, 3), ("Borduria", 1, 3)]
    mv = {r.region: r for r in jobs.refresh_region_metrics(spark, golden).collect()}
    assert mv["North"].avg_population == D("150") and mv["South"].avg_population == D("500")
    assert mv["South"].avg_generosity is None
    view = jobs.country_metrics_view(spark, golden)
    assert view.count() == 4 and view.columns[0] == "country_name"


def test_xml_reports(spark, golden, wh):
    assert rows(jobs.xml_members_of(spark, golden), "country_name") == [
        ("Aland",), ("Borduria",), ("Brazil",)]
    assert [tuple(r) for r in jobs.xml_membership_rank(spark, golden, country="Brazil").collect()] \
        == [("Brazil", 3, 1)]
    assert [(r.country_name, r.unemployment)
            for r in jobs.xml_high_unemployment(spark, golden).collect()] == [
        ("Elbonia", "40"), ("Aland", "25.5")]
    export = jobs.xml_country_export(spark, golden).collect()[0].formatted_xml
    import xml.etree.ElementTree as ET
    root = ET.fromstring(export)
    assert root.tag == "world_data" and len(root) == 5
    assert root[0].find("name").text == "AlandAlandia"
    assert root[1].find("government").text == "crown & council"
    airports = rows(jobs.staged_airports(spark, golden), "iata", "pais", "elevacao")
    assert airports == [("AAA", "A", "10"), ("AAB", "a", None), ("BBB", "B", None),
                        ("ZZZ", "ZZ", None)]


def test_json_reports(spark, golden, wh):
    assert rows(jobs.json_poor_air_quality(spark, golden), "country_name", "air_quality_round") == [
        ("Brazil", D("100.01")), ("World", D("120.50"))]
    assert rows(jobs.json_mean_precipitation(spark, golden), "country_name",
                "air_precipitation_round") == [("Aland", D("550.50")), ("Brazil", None)]


def test_staged_inspection(spark, golden, wh):
    assert [r.country_name for r in jobs.staged_above_score(spark, golden).collect()] == [
        "Aland", "borduria", "Brazil"]
    assert [r.rank_geral for r in jobs.staged_by_rank(spark, golden).collect()] == [1, 2, 3, 4, 5]


def test_integrity_and_counts(spark, golden, wh):
    assert jobs.validate_star_integrity(spark, golden).count() == 0
    counts = {r.table_name: r.row_count for r in jobs.load_row_counts(spark, golden).collect()}
    assert counts["dim_country"] == 6 and counts["stg_mondial_xml"] == 1
    assert counts["ft_weather_metrics"] == 4 and len(counts) == 11


def test_quality_reports(spark, golden, wh):
    unmatched = rows(jobs.unmatched_feed_names(spark, golden), "feed", "name", "occurrences")
    assert unmatched == [("indicator", "World", 1), ("survey", "Nowhere", 1)]
    codes = rows(jobs.unresolved_member_codes(spark, golden), "kind", "code", "occurrences")
    assert codes == [("airport", "ZZ", 1), ("organization", "ZZ", 1)]
    assert jobs.duplicate_country_names(spark, golden).count() == 0
    quality = jobs.survey_quality_report(spark, golden).collect()[0]
    assert quality.records == 5 and quality.blank_fields == 1 and quality.unmatched == 1
