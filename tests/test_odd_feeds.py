"""Feeds with less common but valid contents: nested countries, declared encodings, quoted
line breaks, numbers in exponent form, and values that don't fit. All texts are made up."""

from __future__ import annotations

import csv
import io
import json
import random
import tempfile

import pytest
from conftest import SURVEY_CSV, write_feeds

from starhouse import jobs
from starhouse.plans.warehouse import LoadError
from starhouse.sources import elements, geo, indicators, survey

NESTED_XML = """<?xml version="1.0" encoding="ISO-8859-1"?>
<!DOCTYPE mondial SYSTEM "mondial.dtd">
<mondial>
  <country car_code="M" memberships="org-UN org-X"><name>Mé &amp; Co</name><name>Second</name>
    <unemployment>21.5</unemployment><government>union</government>
    <province><city><name>Inner</name></city><name>West</name>
      <country car_code="N" memberships="org-UN"><name>Nested</name><unemployment>30</unemployment></country>
    </province>
  </country>
  <union><country car_code="O" memberships=" org-UNX"><unemployment>20</unemployment></country></union>
</mondial>
"""


@pytest.fixture(scope="module")
def odd(spark):
    page = ('[{"page": 1}, [{"country": {"value": "Aa"}, "date": "2015", "indicator": {"id": "EN.ATM.PM25.MC.M3"}},'
            ' {"country": {"value": null}, "date": "2015", "value": 1.23456789012345678901E1, "n": [1.50, "2"]},'
            ' {"country": {"value": "Bb"}, "date": "2015", "value": 150.50, "indicator": {"id": "EN.ATM.PM25.MC.M3"}}]]')
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/feeds"
    files = [("happiness2015_1.csv", SURVEY_CSV), ("happiness2015_2.csv", SURVEY_CSV.split("\n")[0] + "\n")]
    return write_feeds(spark, folder, [("mondial.xml", NESTED_XML)], [("worldbankAirQualityCountries.json", page)], files)


def test_countries_inside_other_elements_are_reported(spark, odd):
    members = {tuple(r) for r in jobs.xml_members_of(spark, odd).collect()}
    assert members == {("Mé & Co", "org-UN org-X"), ("Nested", "org-UN"), (None, " org-UNX")}
    assert [(r.country_name, r.ranking) for r in jobs.membership_leaderboard(spark, odd).collect()][0] == ("Mé & Co", 1)
    high = [tuple(r) for r in jobs.xml_high_unemployment(spark, odd).collect()]
    assert high == [("Nested", None, "30"), ("Mé & Co", "union", "21.5")]


def test_elements_know_what_is_around_them():
    city, = elements.elements_of(geo.ET.tostring(geo.ET.fromstring(NESTED_XML), encoding="unicode"), ("city",))
    assert [(e.tag, e.name) for e in city.enclosing()] == [("mondial", None), ("country", "Mé & Co"), ("province", "West")]


def test_declared_encoding_of_decoded_text_does_not_count():
    pruned, error, *counts = geo.prune_document(NESTED_XML)
    assert error is None and "Mé &amp; Co" in pruned and counts == [1, 0, 0, 0]


def test_malformed_document_fails_the_scan(spark):
    docs = spark.createDataFrame([(1, "a.xml", "<a><b></a>")], "doc_id long, file_path string, body string")
    with pytest.raises(Exception, match="document 1: malformed XML"):
        elements.find_elements(docs, ("b",)).collect()


def test_numbers_stay_as_written_on_their_own_record(spark, odd):
    found = {r.record_pos: (r.country_name, r.value_text, str(r.value)) for r in jobs.shred_indicator_records(spark, odd).collect()}
    assert found == {1: ("Aa", None, "None"), 2: (None, "1.23456789012345678901E1", "12.345678901234567890100000"),
                     3: ("Bb", "150.50", "150.500000000000000000000000")}
    assert [r.country_name for r in jobs.json_poor_air_quality(spark, odd).collect()] == ["Bb"]
    entries = {(r.record_pos, r.key): r.value for r in jobs.json_record_kv(spark, odd).collect()}
    assert entries[2, "value"] == "1.23456789012345678901E1" and entries[2, "n"] == '[1.50,"2"]' and entries[3, "date"] == "2015"


def test_staged_json_keeps_every_number_and_refuses_what_is_no_json(spark):
    good = ['[1.50, -0, "a\\\\\\"1", {"a 1": 1e-7, "b": [12345678901234567890123456789012345678901234]}, null, true]',
            '{"12": 12}', "7", '"7"', "[]", '[{"x": "\\u00e9 \\" : 1, 2"}]', '["' + "long " * 20_000 + '", 1]',
            json.dumps([["text"] * 20_000, 1])]
    bad = ["{1: 2}", "[01]", "[1.]", "[1.2.3]", "[1 2]", "[-]", "[1e]", "nope", "[1", "[1.5:2]", '{"a":1"b"}']
    pages = spark.createDataFrame([(k, "x/a.json", t) for k, t in enumerate(good + bad)], "page_id long, file_path string, body string")
    staged = {}
    for r in sorted(indicators.stage_elements(pages).collect(), key=lambda r: r.element_pos):
        staged.setdefault(r.page_id, []).append(r.json_data if r.valid else None)
    written = lambda text: json.loads(text, parse_float=lambda x: ("number", x), parse_int=lambda x: ("number", x))
    for k, text in enumerate(good):
        whole = written(text)
        assert [written(t) for t in staged.get(k, [])] == (whole if isinstance(whole, list) else [whole]), text
    assert all(staged[len(good) + k] == [None] for k in range(len(bad)))


def test_csv_records_equal_a_plain_reader(spark, monkeypatch):
    monkeypatch.setattr(survey, "LINES_PER_BLOCK", 3)
    rng, files, rows = random.Random(5), {}, []
    for f in range(30):
        out = io.StringIO()
        writer = csv.writer(out, lineterminator="\n")
        for _ in range(rng.randint(1, 12)):
            writer.writerow(["".join(rng.choices('ab",\n ', k=rng.randint(0, 9))) for _ in range(3)])
        files[f"f{f}"] = out.getvalue()
        rows += [(f"f{f}", n, line) for n, line in enumerate(out.getvalue().split("\n"), 1)]
    lines = spark.createDataFrame(rows, "file_path string, line_no int, line string").repartition(5)
    got = {}
    for r in sorted(survey.survey_rows(lines).collect(), key=lambda r: r.line_no):
        got.setdefault(r.file_path, [r.header]).append(r.fields)
    for name, text in files.items():
        records = [r for r in csv.reader(io.StringIO(text, newline="")) if r]
        records = [r for r in records if any(x.strip() for x in r) or len(r) > 1]
        assert got.get(name, records[:1]) == records


def test_survey_values_that_do_not_fit_fail_the_load(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/feeds"
    write_feeds(spark, folder, survey_files=[("happiness2015.csv", SURVEY_CSV.replace(",7.5,", ",12345.6,"))])
    with pytest.raises(LoadError, match="happiness_score.*12345.6"):
        jobs.stage_survey_csv(spark, folder)


def test_files_without_records_are_reported(spark, odd):
    report = {r.file_path.rsplit("_", 1)[-1]: (r.records, r.blank_fields, r.unmatched) for r in jobs.survey_quality_report(spark, odd).collect()}
    assert report == {"1.csv": (5, 1, 5), "2.csv": (0, 0, 0)}
