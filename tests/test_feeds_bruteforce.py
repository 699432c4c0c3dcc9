"""The star loads against a plain-Python brute force over the landed tables.

The brute force parses every document, page and line with the standard
library (``xml.etree``, ``json`` with exact decimals, ``csv``) on one
machine and applies the load rules directly; the Spark jobs must agree with
it on the real dirty tables.
"""

from __future__ import annotations

import csv
import json
import os
import re
import xml.etree.ElementTree as ET
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq
import pytest

from starhouse import jobs
from starhouse.plans.warehouse import current_warehouse

SCALES = ["sf0.001", "odd"]


def _table(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def _key(name):
    if name is None:
        return None
    k = name.strip(" ").upper()
    return k or None


def _q(value, places):
    return value.quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP)


def survey_rows(folder):
    by_file = {}
    for r in _table(folder, "survey_lines"):
        by_file.setdefault(r["file_path"], []).append(r)
    out = []
    for lines in by_file.values():
        lines.sort(key=lambda r: r["line_no"])
        texts = [re.sub(r"\r$", "", r["line"]) for r in lines]
        texts = [t for t in texts if t.strip()]
        header = [h.strip() for h in next(csv.reader([texts[0]]))]
        for t in texts[1:]:
            fields = next(csv.reader([t]))
            rec = dict(zip(header, fields))
            name = (rec.get("Country") or "").strip() or None
            region = (rec.get("Region") or "").strip() or None
            score = (rec.get("Happiness Score") or "").strip()
            out.append({"name": name, "region": region,
                        "score": _q(Decimal(score), 3) if score else None})
    return out


def countries(folder):
    out = []
    for d in _table(folder, "geo_documents"):
        body = "\n".join(line for line in d["body"].split("\n") if "<!DOCTYPE" not in line)
        root = ET.fromstring(body.encode("utf-8"))
        for kind in ("country", "organization", "sea", "airport"):
            for el in root.findall(kind):
                out.append((kind, el))
    return out


def first_text(el, tag):
    child = el.find(tag)
    return None if child is None else (child.text or "")


def expected_star(folder):
    survey = survey_rows(folder)
    entities = countries(folder)
    xml_countries = [el for kind, el in entities if kind == "country"]
    named = [(first_text(el, "name"), el) for el in xml_countries if el.find("name") is not None]
    regions = {}
    for s in survey:
        regions.setdefault(_key(s["name"]), []).append(s["region"])
    dim = set()
    for nm, _ in named:
        for region in regions.get(_key(nm), [None]):
            dim.add((nm, region if region is not None else "N/A"))
    dim_keys = {}
    for nm, region in dim:
        dim_keys.setdefault(_key(nm), []).append((nm, region))
    code_to_rows = {}
    for nm, el in named:
        code = _key(el.get("car_code"))
        if code:
            code_to_rows.setdefault(code, []).extend(dim_keys.get(_key(nm), []))
    religions = {(row, first_text(el, "religion")) for nm, el in named
                 if el.find("religion") is not None for row in dim_keys.get(_key(nm), [])}
    orgs = Counter()
    seas = Counter()
    airports = Counter()
    for kind, el in entities:
        if kind == "organization":
            tokens = set(" ".join(m.get("country") or "" for m in el.findall("members"))
                         .upper().split(" ")) - {""}
            for t in tokens:
                for row in code_to_rows.get(t, []):
                    orgs[(first_text(el, "name"), row)] += 1
        elif kind == "sea" and el.get("country") is not None:
            for t in set(el.get("country").upper().split(" ")) - {""}:
                for row in code_to_rows.get(t, []):
                    seas[(first_text(el, "name"), row)] += 1
        elif kind == "airport" and el.find("name") is not None:
            for row in code_to_rows.get(_key(el.get("country")), []):
                airports[(first_text(el, "name"), row)] += 1
    weather = {}
    for p in _table(folder, "indicator_pages"):
        doc = json.loads(p["body"], parse_float=Decimal)
        if not isinstance(doc, list) or len(doc) < 2 or not isinstance(doc[1], list):
            continue
        for rec in doc[1]:
            ind = _key((rec.get("indicator") or {}).get("id"))
            value = rec.get("value")
            if ind not in ("EN.ATM.PM25.MC.M3", "AG.LND.PRCP.MM") or value is None:
                continue
            for row in dim_keys.get(_key((rec.get("country") or {}).get("value")), []):
                k = (row, int(str(rec["date"]).strip()))
                cur = weather.setdefault(k, [None, None])
                i = 0 if ind == "EN.ATM.PM25.MC.M3" else 1
                v = Decimal(value)
                cur[i] = v if cur[i] is None else max(cur[i], v)
    weather = {k: (None if a is None else _q(a, 4), None if b is None else _q(b, 10))
               for k, (a, b) in weather.items()}
    return dim, religions, orgs, seas, airports, weather


@pytest.mark.parametrize("scale", SCALES)
def test_star_matches_brute_force(spark, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    dim, religions, orgs, seas, airports, weather = expected_star(folder)
    wh = current_warehouse(spark, folder)
    names = {r.id_country: (r.nm_country, r.region) for r in wh.table("dim_country").collect()}
    assert set(names.values()) == dim and len(names) == len(dim)
    got_rel = {(names[r.id_country], r.nm_religion) for r in wh.table("dim_religion").collect()}
    assert got_rel == religions
    assert Counter((r.nm_organization, names[r.id_country])
                   for r in wh.table("dim_organization").collect()) == orgs
    assert Counter((r.nm_sea, names[r.id_country]) for r in wh.table("dim_sea").collect()) == seas
    assert Counter((r.nm_airport, names[r.id_country])
                   for r in wh.table("dim_airport").collect()) == airports
    got_weather = {(names[r.id_country], r.year): (r.avg_air_quality, r.avg_precipitation)
                   for r in wh.table("ft_weather_metrics").collect()}
    assert got_weather == weather
    assert jobs.validate_star_integrity(spark, folder).count() == 0


def _mask(text, int_digits, frac_digits):
    pattern = rf"[+-]?(?=\.?[0-9])[0-9]{{0,{int_digits}}}(\.[0-9]{{0,{frac_digits}}})?"
    return Decimal(text) if text is not None and re.fullmatch(pattern, text) else None


@pytest.mark.parametrize("scale", SCALES)
def test_reports_match_brute_force(spark, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    survey = survey_rows(folder)
    entities = countries(folder)
    named = [(first_text(el, "name"), el) for kind, el in entities
             if kind == "country" and el.find("name") is not None]
    names = {_key(nm) for nm, _ in named}
    regions = {}
    for s in survey:
        regions.setdefault(_key(s["name"]), []).append(s["region"] or "N/A")
    by_region = {}
    for s in survey:
        if _key(s["name"]) in names and s["score"] is not None:
            for region in regions[_key(s["name"])]:
                by_region.setdefault(region, []).append(s["score"])
    want = {r: (_q(sum(v) / len(v), 3), len(v)) for r, v in by_region.items()}
    got = {r.region: (r.avg_happiness, r.country_count)
           for r in jobs.region_happiness(spark, folder).collect()}
    assert got == want

    high = []
    for kind, el in entities:
        if kind != "country":
            continue
        text = first_text(el, "unemployment")
        rate = _mask(text, 3, 3)
        if rate is not None and rate > 20:
            high.append((first_text(el, "name") if el.find("name") is not None else None,
                         first_text(el, "government"), text, rate))
    got_high = [(r.country_name, r.government, r.unemployment)
                for r in jobs.xml_high_unemployment(spark, folder).collect()]
    assert sorted(got_high, key=str) == sorted([h[:3] for h in high], key=str)
    rates = [_mask(t, 3, 3) for _, _, t in got_high]
    assert rates == sorted(rates, reverse=True)

    members = [(first_text(el, "name") if el.find("name") is not None else None,
                len(el.get("memberships").split()))
               for kind, el in entities
               if kind == "country" and "org-UN" in (el.get("memberships") or "")]
    counts = [n for _, n in members]
    want_rank = sorted(((nm, n, 1 + sum(1 for m in counts if m > n)) for nm, n in members),
                       key=str)
    got_rank = sorted((tuple(r) for r in jobs.membership_leaderboard(spark, folder).collect()),
                      key=str)
    assert got_rank == want_rank


def indicator_records(folder):
    out = []
    for p in _table(folder, "indicator_pages"):
        doc = json.loads(p["body"], parse_float=Decimal)
        if not isinstance(doc, list) or len(doc) < 2 or not isinstance(doc[1], list):
            continue
        for pos, rec in enumerate(doc[1], start=1):
            ind = _key((rec.get("indicator") or {}).get("id"))
            if ind not in ("EN.ATM.PM25.MC.M3", "AG.LND.PRCP.MM", "AG.SRF.TOTL.K2"):
                continue
            try:
                year = int(str(rec.get("date")).strip())
            except ValueError:
                year = None
            value = rec.get("value")
            out.append({"ind": ind, "year": year, "key": _key((rec.get("country") or {}).get("value")),
                        "value": None if value is None else Decimal(value),
                        "order": (p["fetched_at"], p["page_id"], pos)})
    return out


@pytest.mark.parametrize("scale", SCALES)
def test_indicator_analytics_match_brute_force(spark, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    dim = expected_star(folder)[0]
    rows_by_key = {}
    for nm, region in dim:
        rows_by_key.setdefault(_key(nm), []).append((nm, region))
    recs = indicator_records(folder)

    coverage = {}
    for r in recs:
        c = coverage.setdefault((r["ind"], r["year"]), [0, 0, set()])
        c[0] += 1
        if r["value"] is not None:
            c[1] += 1
            c[2].update(rows_by_key.get(r["key"], []))
    want = {k: (a, b, len(s)) for k, (a, b, s) in coverage.items()}
    got = {(r.indicator_id, r.year): (r.records, r.non_null, r.countries)
           for r in jobs.indicator_coverage(spark, folder).collect()}
    assert got == want

    values, latest = {}, {}
    for r in recs:
        for nm in {nm for nm, _ in rows_by_key.get(r["key"], [])}:
            k = (nm, r["ind"], r["year"])
            if r["value"] is not None:
                values.setdefault(k, set()).add(r["value"])
            if k not in latest or r["order"] > latest[k]["order"]:
                latest[k] = r
    want_conflicts = {k: (len(v), min(v), max(v)) for k, v in values.items() if len(v) > 1}
    got_conflicts = {(r.nm_country, r.indicator_id, r.year): (r.distinct_values, r.min_value,
                                                              r.max_value)
                     for r in jobs.conflicting_readings(spark, folder).collect()}
    assert got_conflicts == want_conflicts
    got_latest = {(r.nm_country, r.indicator_id, r.year): r.value
                  for r in jobs.latest_indicator_values(spark, folder).collect()}
    assert got_latest == {k: r["value"] for k, r in latest.items()}


@pytest.mark.parametrize("scale", SCALES)
def test_weather_rollup_matches_brute_force(spark, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    weather = expected_star(folder)[5]
    groups = {}
    for ((nm, region), _year), (air, rain) in weather.items():
        for key in ((nm, region), (nm, None), (None, None)):
            g = groups.setdefault(key, ([], []))
            if air is not None:
                g[0].append(air)
            if rain is not None:
                g[1].append(rain)

    def mean(values):
        return _q(sum(values) / len(values), 2) if values else None

    want = {k: (mean(a), mean(r)) for k, (a, r) in groups.items()}
    got = {(r.country, r.region): (r.avg_air_quality, r.avg_precipitation)
           for r in jobs.weather_rollup(spark, folder).collect()}
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
def test_happiness_ranks_match_brute_force(spark, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    dim = expected_star(folder)[0]
    rows_by_key = {}
    for nm, region in dim:
        rows_by_key.setdefault(_key(nm), []).append((nm, region))
    facts = [(row, s["score"]) for s in survey_rows(folder)
             for row in rows_by_key.get(_key(s["name"]), [])]

    def before(score, pool):
        # NULL ranks first; otherwise every NULL and every larger score comes before.
        if score is None:
            return 0
        return sum(1 for x in pool if x is None or x > score)

    scores = [s for _, s in facts]
    want = sorted(((nm, region, before(s, scores) + 1,
                    before(s, [x for (_, r), x in facts if r == region]) + 1)
                   for (nm, region), s in facts), key=str)
    got = sorted(((r.country, r.region, r.global_rank, r.regional_rank)
                  for r in jobs.happiness_ranks(spark, folder).collect()), key=str)
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
def test_quality_reports_match_brute_force(spark, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    entities = countries(folder)
    known = {_key(el.get("car_code")) for kind, el in entities if kind == "country"} - {None}
    codes = Counter()
    for kind, el in entities:
        if kind == "organization":
            for t in " ".join(m.get("country") or "" for m in el.findall("members")).upper().split(" "):
                if t and t not in known:
                    codes[("organization", t)] += 1
        elif kind == "sea":
            for t in (el.get("country") or "").upper().split(" "):
                if t and t not in known:
                    codes[("sea", t)] += 1
        elif kind == "airport":
            code = _key(el.get("country"))
            if code and code not in known:
                codes[("airport", code)] += 1
    got = {(r.kind, r.code): r.occurrences
           for r in jobs.unresolved_member_codes(spark, folder).collect()}
    assert got == dict(codes)

    dim = expected_star(folder)[0]
    dim_keys = {_key(nm) for nm, _ in dim}
    unmatched = Counter()
    for s in survey_rows(folder):
        if s["name"] is not None and _key(s["name"]) not in dim_keys:
            unmatched[("survey", s["name"])] += 1
    for p in _table(folder, "indicator_pages"):
        doc = json.loads(p["body"], parse_float=Decimal)
        if not isinstance(doc, list) or len(doc) < 2 or not isinstance(doc[1], list):
            continue
        for rec in doc[1]:
            ind = _key((rec.get("indicator") or {}).get("id"))
            name = (rec.get("country") or {}).get("value")
            if ind in ("EN.ATM.PM25.MC.M3", "AG.LND.PRCP.MM") and rec.get("value") is not None \
                    and _key(name) not in dim_keys:
                unmatched[("indicator", name)] += 1
    got_names = {(r.feed, r.name): r.occurrences
                 for r in jobs.unmatched_feed_names(spark, folder).collect()}
    assert got_names == dict(unmatched)


SURVEY_SCALES = [("Happiness Rank", "rank_geral", None), ("Country", "country_name", None),
                 ("Region", "region", None), ("Happiness Score", "happiness_score", 3),
                 ("Standard Error", "standard_error", 5),
                 ("Economy (GDP per Capita)", "gdp_per_capita", 3), ("Family", "social_support", 3),
                 ("Health (Life Expectancy)", "life_expectancy", 3), ("Freedom", "freedom", 3),
                 ("Generosity", "generosity", 3),
                 ("Trust (Government Corruption)", "corruption_percept", 3),
                 ("Dystopia Residual", "dystopia_residual", 5)]


@pytest.mark.parametrize("scale", SCALES)
def test_survey_staging_matches_brute_force(spark, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    by_file = {}
    for r in _table(folder, "survey_lines"):
        by_file.setdefault(r["file_path"], []).append(r)
    want = []
    for lines in by_file.values():
        lines.sort(key=lambda r: r["line_no"])
        texts = [t for t in (re.sub(r"\r$", "", r["line"]) for r in lines) if t.strip()]
        header = [h.strip() for h in next(csv.reader([texts[0]]))]
        for t in texts[1:]:
            rec = dict(zip(header, next(csv.reader([t]))))
            row = []
            for head, _, places in SURVEY_SCALES:
                text = (rec.get(head) or "").strip() or None
                if head == "Happiness Rank":
                    row.append(int(text))
                elif places is None or text is None:
                    row.append(text)
                else:
                    row.append(_q(Decimal(text), places))
            want.append(tuple(row))
    got = [tuple(r) for r in jobs.stage_survey_csv(spark, folder)
           .select(*[c for _, c, _ in SURVEY_SCALES]).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


FACT_FROM_SURVEY = [("Happiness Score", 3), ("Economy (GDP per Capita)", 3), ("Freedom", 3),
                    ("Trust (Government Corruption)", 3), ("Generosity", 3),
                    ("Health (Life Expectancy)", 3), ("Family", 3), ("Dystopia Residual", 5)]


@pytest.mark.parametrize("scale", SCALES)
def test_country_fact_matches_brute_force(spark, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    dim = expected_star(folder)[0]
    rows_by_key = {}
    for nm, region in dim:
        rows_by_key.setdefault(_key(nm), []).append((nm, region))
    xml = {}
    for kind, el in countries(folder):
        if kind == "country" and el.find("name") is not None:
            pops = el.findall("population")
            rates = [first_text(el, t) for t in ("infant_mortality", "unemployment", "inflation")]
            xml[_key(first_text(el, "name"))] = (
                int(pops[-1].text.strip()) if pops else None,
                [None if t is None else _q(Decimal(t.strip()), 4) for t in rates])
    want = []
    by_file = {}
    for r in _table(folder, "survey_lines"):
        by_file.setdefault(r["file_path"], []).append(r)
    for lines in by_file.values():
        lines.sort(key=lambda r: r["line_no"])
        texts = [t for t in (re.sub(r"\r$", "", r["line"]) for r in lines) if t.strip()]
        header = [h.strip() for h in next(csv.reader([texts[0]]))]
        for t in texts[1:]:
            rec = dict(zip(header, next(csv.reader([t]))))
            key = _key((rec.get("Country") or "").strip())
            measures = []
            for head, places in FACT_FROM_SURVEY:
                text = (rec.get(head) or "").strip()
                measures.append(_q(_q(Decimal(text), places), 4) if text else None)
            pop, rates = xml.get(key, (None, [None, None, None]))
            for row in rows_by_key.get(key, []):
                want.append((row, 2015, pop, *measures, *rates))
    wh = current_warehouse(spark, folder)
    names = {r.id_country: (r.nm_country, r.region) for r in wh.table("dim_country").collect()}
    got = [(names[r.id_country], *tuple(r)[1:]) for r in wh.table("ft_country_metrics").collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def _canon(el):
    """An element as comparable data: tag, attributes, stripped text, children."""
    return (el.tag, sorted(el.attrib.items()), (el.text or "").strip(),
            [_canon(c) for c in el], (el.tail or "").strip())


@pytest.mark.parametrize("scale", SCALES)
def test_pruned_documents_match_brute_force(spark, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    want = {}
    for d in _table(folder, "geo_documents"):
        body = "\n".join(line for line in d["body"].split("\n") if "<!DOCTYPE" not in line)
        root = ET.fromstring(body.encode("utf-8"))
        kept = [c for kind in ("country", "organization", "sea", "airport") for c in root.findall(kind)]
        for c in kept:
            c.tail = None
        want[d["file_path"].rsplit("/", 1)[-1]] = [_canon(c) for c in kept]
    got = {}
    for r in jobs.stage_geo_xml(spark, folder).collect():
        root = ET.fromstring(r.dados_xml.encode("utf-8"))
        assert root.tag == "mondial"
        for c in root:
            c.tail = None
        got[r.fonte] = [_canon(c) for c in root]
    assert got == want
