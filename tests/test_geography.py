"""Nearest airports and travel steps against plain searches. All places are made up."""

from __future__ import annotations

import math
import os
import random
from collections import defaultdict

import pytest
from conftest import data_dir

from starhouse import jobs
from starhouse.plans.warehouse import current_warehouse

AIRPORTS = "fonte string, position int, latitude string, longitude string"


def distance(a, b):
    """Great-circle distance in km by the angle between two unit vectors."""
    def vector(p):
        lat, lon = map(math.radians, p)
        return math.cos(lat) * math.cos(lon), math.cos(lat) * math.sin(lon), math.sin(lat)
    x, y = vector(a), vector(b)
    return 6371 * 2 * math.asin(min(1, math.dist(x, y) / 2))


def check_nearest(rows, found, k=3):
    places = {(f, p): (float(lat), float(lon)) for f, p, lat, lon in rows}
    near = defaultdict(dict)
    for r in found:
        near[r.fonte, r.position][r.ranking] = ((r.near_fonte, r.near_position), r.distance_km)
    for own, place in places.items():
        expected = sorted((distance(place, p), other) for other, p in places.items() if other != own)[:k]
        got = near.get(own, {})
        assert sorted(got) == list(range(1, len(expected) + 1))
        for turn, (km, _) in enumerate(expected, 1):
            other, stated = got[turn]
            assert other != own and abs(stated - km) < 1e-3 and abs(distance(place, places[other]) - stated) < 1e-3
        assert len({o for o, _ in got.values()}) == len(got)


def test_airports_of_the_feed(spark):
    folder = os.path.join(data_dir(), "sf0.001")
    rows = [tuple(r) for r in current_warehouse(spark, folder).table("geo_airport").select(
        "fonte", "position", "latitude", "longitude").collect() if r.latitude and r.longitude]
    check_nearest(rows, jobs.nearest_airports(spark, folder).collect())


def steps_from(start, countries, seas):
    """Plain breadth-first search over pairs of neighbours."""
    names, groups = {}, defaultdict(set)
    for code, own, _ in countries:
        if code and code.strip():
            key = code.strip().upper()
            names[key] = min((n for n in (names.get(key), own[0] if own else None) if n is not None), default=None)
    for code, _, borders in countries:
        for other in borders:
            if code and other:
                groups["b", code.strip().upper(), other.strip().upper()] = {code.strip().upper(), other.strip().upper()}
    for k, (own, shores) in enumerate(seas):
        groups[("s", own[0]) if own else k] |= set((shores or "").upper().split())
    steps, reached = {start: 0} if start in names else {}, [start] if start in names else []
    for code in reached:
        for members in groups.values():
            if code in members:
                for other in members & names.keys():
                    if other not in steps:
                        steps[other] = steps[code] + 1
                        reached.append(other)
    return {(code, n, steps.get(code)) for code, n in names.items()}


def test_steps_of_the_feed(spark):
    folder = os.path.join(data_dir(), "sf0.001")
    wh = current_warehouse(spark, folder)
    countries = [tuple(r) for r in wh.table("geo_country").select("car_code", "names", "borders").collect()]
    seas = [tuple(r) for r in wh.table("geo_sea").select("names", "country").collect()]
    assert {tuple(r) for r in jobs.travel_steps(spark, folder).collect()} == steps_from("MR", countries, seas)
