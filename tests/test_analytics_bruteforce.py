"""Country analytics and feed revisions against plain Python over the same tables."""

from __future__ import annotations

import json
import math
import os
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

import pyarrow.parquet as pq
import pytest

from starhouse import jobs
from starhouse.plans.reports import CORRELATED_MEASURES
from starhouse.plans.warehouse import current_warehouse

from test_feeds_bruteforce import _key, countries

SCALES = ["sf0.001", "odd"]


@pytest.fixture(params=SCALES)
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def _rounded(value: Fraction, places: int) -> Decimal:
    units = math.floor(abs(value) * 10 ** places + Fraction(1, 2))
    return Decimal(units if value >= 0 else -units).scaleb(-places)


def _tables(spark, folder, *names):
    wh = current_warehouse(spark, folder)
    return [[r.asDict() for r in wh.table(n).collect()] for n in names]


def test_weather_trends(spark, folder):
    weather, dim = _tables(spark, folder, "ft_weather_metrics", "dim_country")
    named = {d["id_country"]: (d["nm_country"], d["region"]) for d in dim}
    series = defaultdict(lambda: ([], []))
    for r in weather:
        for points, measure in zip(series[named[r["id_country"]]], ("avg_air_quality", "avg_precipitation")):
            if r[measure] is not None:
                points.append((r["year"], Fraction(r[measure])))

    def slope(points):
        if len(points) < 2:
            return None
        mx, my = (Fraction(sum(p[i] for p in points)) / len(points) for i in (0, 1))
        return _rounded(sum((x - mx) * (y - my) for x, y in points) / sum((x - mx) ** 2 for x, _ in points), 4)

    want = {k: (len(a), slope(a), len(r), slope(r)) for k, (a, r) in series.items()}
    got = {(r[0], r[1]): tuple(r[2:]) for r in jobs.weather_trends(spark, folder).collect()}
    assert got == want and any(v[1] for v in want.values())


def test_happiness_correlations(spark, folder):
    fact, weather, dim = _tables(spark, folder, "ft_country_metrics", "ft_weather_metrics", "dim_country")
    regions = {d["id_country"]: d["region"] for d in dim}
    skies = {r["id_country"]: r for r in weather if r["year"] == 2015}
    pairs = defaultdict(list)
    for r in fact:
        merged = skies.get(r["id_country"], {}) | r
        for m in CORRELATED_MEASURES:
            for region in (regions[r["id_country"]], None):
                both = (r["happiness_score"], merged.get(m))
                pairs[region, m] += [both] if None not in both else []
    got = {(r.region, r.measure): r for r in jobs.happiness_correlations(spark, folder).collect()}
    assert got.keys() == pairs.keys()
    for k, both in pairs.items():
        assert got[k].countries == len(both)
        xs, ys = [Fraction(x) for x, _ in both], [Fraction(y) for _, y in both]
        if len(set(xs)) < 2 or len(set(ys)) < 2:
            assert got[k].correlation is None
            continue
        mx, my = sum(xs) / len(xs), sum(ys) / len(ys)
        r = float(sum((x - mx) * (y - my) for x, y in zip(xs, ys))) / math.sqrt(
            sum((x - mx) ** 2 for x in xs) * sum((y - my) ** 2 for y in ys))
        assert abs(float(got[k].correlation) - r) <= 0.5001e-4


def test_population_density(spark, folder):
    fact, dim = _tables(spark, folder, "ft_country_metrics", "dim_country")
    latest = {r.nm_country: r.value for r in jobs.latest_indicator_values(spark, folder)
              .where("indicator_id = 'AG.SRF.TOTL.K2' and year = 2015").collect()}
    named = {d["id_country"]: (d["nm_country"], d["region"]) for d in dim}
    want = {}
    for r in fact:
        name = named[r["id_country"]]
        area, people = latest.get(name[0]), r["population"]
        want[name] = (people, area, _rounded(Fraction(people) / Fraction(area), 2) if people is not None and area else None)
    got = {(r[0], r[1]): tuple(r[2:]) for r in jobs.population_density(spark, folder).collect()}
    assert got == want and any(v[2] for v in want.values())


def test_resolve_alternative_names(spark, folder):
    others = defaultdict(set)
    for kind, el in countries(folder):
        names = [n.text for n in el.findall("name")] if kind == "country" else []
        for other in names[1:]:
            others[_key(other)].add(names[0])
    want = {(r.feed, r.name, nm): (r.occurrences, len(others[_key(r.name)]))
            for r in jobs.unmatched_feed_names(spark, folder).collect()
            for nm in others.get(_key(r.name), ())}
    got = {tuple(r[:3]): tuple(r[3:]) for r in jobs.resolve_alternative_names(spark, folder).collect()}
    assert got == want
    assert want or not folder.endswith("odd")  # the smallest tables hold no such name


def test_indicator_revisions(spark, folder):
    requests = defaultdict(list)
    for p in pq.read_table(f"{folder}/indicator_pages.parquet").to_pylist():
        doc = json.loads(p["body"], parse_float=Decimal)
        if isinstance(doc, list) and len(doc) > 1 and isinstance(doc[1], list):
            first = {}
            for rec in doc[1]:
                first.setdefault(((rec.get("country") or {}).get("id"), rec.get("date")), rec.get("value"))
            requests[p["indicator_code"], p["country_code"], p["page_no"]].append((p["fetched_at"], p["page_id"], first))
    want = {}
    for fetched in requests.values():
        fetched.sort(key=lambda f: f[:2])
        for (_, before, old), (_, page, new) in zip(fetched, fetched[1:]):
            shared = old.keys() & new.keys()
            want[page] = (before, len(shared), sum(old[k] != new[k] for k in shared))
    rows = jobs.indicator_revisions(spark, folder).collect()
    assert len(rows) == len(want)
    assert {r.page_id: (r.earlier_page_id, r.compared, r.changed) for r in rows} == want
    assert any(changed for _, _, changed in want.values())
