"""Tables that outlive a build: appended surveys, maintained means, country history, cities."""

from __future__ import annotations

import datetime as dt
import math
import os
import random
import re
import xml.etree.ElementTree as ET
from collections import Counter
from fractions import Fraction

import pytest
from conftest import data_dir

from starhouse import jobs
from starhouse.plans.warehouse import  current_warehouse


@pytest.fixture(scope="module")
def folder():
    return os.path.join(data_dir(), "sf0.001")


def as_set(df):
    found = [tuple(r) for r in df.collect()]
    assert len(found) == len(set(found))
    return set(found)


def name_key(name):
    return name.strip(" ").upper()


def test_cities_equal_a_plain_reading(spark, folder):
    regions = {}
    for r in current_warehouse(spark, folder).table("dim_country").collect():
        regions.setdefault(name_key(r.nm_country), []).append((r.nm_country, r.region))
    expected = Counter()
    for doc in spark.read.parquet(f"{folder}/geo_documents.parquet").collect():
        root = ET.fromstring(re.sub(r"(?m)^.*<!DOCTYPE.*\n", "", doc.body))
        for country in root.findall("country"):
            def visit(element, province):
                for child in element:
                    if child.tag == "city" and child.find("name") is not None:
                        counts = child.findall("population")
                        for known in regions.get(name_key(country.findtext("name") or ""), []):
                            expected[(*known, province, child.findtext("name"), int(counts[-1].text) if counts else None)] += 1
                    visit(child, child.findtext("name") if child.tag == "province" else province)
            visit(country, None)
    cities = jobs.load_dim_city(spark, folder)
    rows = cities.collect()
    assert Counter(tuple(r)[1:] for r in rows) == expected and sum(expected.values()) > 20
    assert len({r.id_city for r in rows}) == len(rows)


def test_population_between_counts_is_on_a_line(spark, folder):
    counts = {}
    for doc in spark.read.parquet(f"{folder}/geo_documents.parquet").collect():
        for country in ET.fromstring(re.sub(r"(?m)^.*<!DOCTYPE.*\n", "", doc.body)).findall("country"):
            counts[name_key(country.findtext("name") or "")] = {int(p.get("year")): int(p.text) for p in country.findall("population")}
    panel = jobs.country_year_panel(spark, folder).collect()
    wh = current_warehouse(spark, folder)
    assert len(panel) == 21 * wh.table("dim_country").count() == len({(r.nm_country, r.region, r.year) for r in panel})
    for r in panel:
        known = counts[name_key(r.nm_country)]
        before, after = max((y for y in known if y <= r.year), default=None), min((y for y in known if y >= r.year), default=None)
        expected = None
        if r.year in known:
            expected = known[r.year]
        elif before and after:
            exact = known[before] + Fraction(known[after] - known[before]) * (r.year - before) / (after - before)
            expected = math.floor(exact + Fraction(1, 2))
        assert (r.population, r.counted) == (expected, r.year in known)
    assert {r.counted for r in panel if r.population} == {True, False}
    names = {r.id_country: (r.nm_country, r.region) for r in wh.table("dim_country").collect()}
    weather = {(*names[r.id_country], r.year): (r.avg_air_quality, r.avg_precipitation) for r in wh.table("ft_weather_metrics").collect()}
    assert all((r.air_quality, r.precipitation) == weather.get((r.nm_country, r.region, r.year), (None, None)) for r in panel)
    assert sum(r.happiness_score is not None for r in panel) == wh.table("ft_country_metrics").filter("happiness_score is not null").count()


def test_reading_stored_means_builds_nothing(spark, folder, monkeypatch):
    stored = as_set(jobs.stored_region_metrics(spark, folder))

    def refuse(*args, **kwargs):
        raise AssertionError("a reader must not build or list feeds")
    monkeypatch.setattr(jobs, "current_warehouse", refuse)
    monkeypatch.setattr("starhouse.plans.warehouse.feeds_fingerprint", refuse)
    assert as_set(jobs.stored_region_metrics(spark, folder)) == stored
