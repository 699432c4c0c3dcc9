"""Operators against brute-force equivalents on small built rows (ties,
NULLs and odd values included)."""

from __future__ import annotations

import random
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from starhouse.functions.numbers import exact_mean, masked_number, round_rational
from starhouse.functions.text import has_token, normalize_key, token_list
from starhouse.operators.keys import with_surrogate_keys
from starhouse.plans import loads
from starhouse.sources import survey


def test_surrogate_keys_dense_and_partition_independent(spark):
    rnd = random.Random(7)
    data = [(rnd.choice(["a", "b", "c", None]), rnd.randint(0, 50)) for _ in range(300)]
    df = spark.createDataFrame(data, "k string, v int")
    one = with_surrogate_keys(df, "id", ["k", "v"])
    other = with_surrogate_keys(df.repartition(7), "id", ["k", "v"], partitions=3)
    ids = sorted(r.id for r in one.collect())
    assert ids == list(range(1, 301))
    expected = sorted(data, key=lambda t: ((t[0] is not None, t[0] or ""), t[1]))
    got = [(r.k, r.v) for r in one.orderBy("id").collect()]
    assert got == expected
    assert sorted(map(tuple, one.collect()), key=str) == sorted(map(tuple, other.collect()), key=str)


def test_surrogate_keys_leave_long_columns_on_the_executors(spark):
    """20 MB of texts are numbered while the driver takes 1 MB of results at most."""
    df = spark.range(200, numPartitions=4).select(
        (F.lit(200) - F.col("id")).alias("k"), F.repeat(F.sha2(F.col("id").cast("string"), 512), F.lit(800)).alias("text"))
    conf, setting = spark.sparkContext._jsc.sc().conf(), "spark.driver.maxResultSize"
    before = conf.get(setting, "1g")
    conf.set(setting, "1m")
    try:
        numbered = with_surrogate_keys(df, "id", ["k"])
        assert numbered.filter("id = k").count() == 200
    finally:
        conf.set(setting, before)


def test_token_join_equals_padded_substring(spark):
    rnd = random.Random(11)
    codes = ["A", "B", "BR", "AB", "C1", "C10"]
    lists = [" ".join(rnd.choice(codes + ["", "br", "ZZ"]) for _ in range(rnd.randint(0, 6)))
             for _ in range(60)]
    left = spark.createDataFrame(list(enumerate(lists)), "i int, list string")
    right = spark.createDataFrame([(c,) for c in codes], "code string")
    tokens = left.select("i", F.explode(token_list("list")).alias("code")).join(right, "code")
    padded = left.join(right, has_token(F.upper("list"), F.col("code")))
    assert sorted((r.i, r.code) for r in tokens.collect()) == \
        sorted((r.i, r.code) for r in padded.collect())


def test_exact_mean_and_rational_rounding(spark):
    rnd = random.Random(5)
    values = [Decimal(rnd.randint(-99999, 99999)).scaleb(-4) for _ in range(50)] + [None]
    df = spark.createDataFrame([(v,) for v in values], "v decimal(10,4)")
    got = df.agg(exact_mean("v", 4, 3).alias("m")).collect()[0].m
    present = [v for v in values if v is not None]
    want = (sum(present) / len(present)).quantize(Decimal("0.001"), rounding=ROUND_HALF_UP)
    assert got == want
    pairs = [(rnd.randint(-10**12, 10**12), rnd.choice([1, 3, 7, 8, -6, 2 * 10**9])) for _ in range(40)]
    pairs += [(5, 2), (-5, 2), (1, 200), (-1, 200)]
    rf = spark.createDataFrame(pairs, "n long, d long").select(
        "n", "d", round_rational(F.col("n"), F.col("d"), 2).alias("q"))
    for r in rf.collect():
        exact = (Decimal(r.n) / Decimal(r.d)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        assert r.q == exact, (r.n, r.d)


def test_masked_numbers(spark):
    texts = ["25.5", "20", "-1.5", "10.3629", "1234.5", "2 5", "", ".5", "1e-06", None, "+3.25"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.m for r in df.select(masked_number("t", 3, 3).alias("m")).collect()]
    want = [Decimal("25.5"), Decimal("20"), Decimal("-1.5"), None, None, None, None,
            Decimal("0.5"), None, None, Decimal("3.25")]
    assert [None if g is None else Decimal(g).normalize() for g in got] == \
        [None if w is None else w.normalize() for w in want]


def test_normalize_key_full_case_mapping(spark):
    df = spark.createDataFrame([("  Straße ",), ("STRASSE",), ("   ",)], "n string")
    assert [r.k for r in df.select(normalize_key("n").alias("k")).collect()] == \
        ["STRASSE", "STRASSE", None]


def test_survey_quoting_and_header_order(spark):
    # Made-up survey lines: quoted commas, doubled quotes, CR endings, reordered header.
    lines = [
        "Region,Country,Happiness Rank,Happiness Score,Interview Count\r",
        '"North, Upper","Say ""Hi"" Land",7,6.1235,12\r',
        "\r",
        ' South ,\tPlain ,8,,3',
    ]
    df = spark.createDataFrame([(i, "f.csv", i + 1, t) for i, t in enumerate(lines)],
                               "line_id long, file_path string, line_no int, line string")
    staged = sorted(tuple(r) for r in survey.stage_survey(df)
                    .select("rank_geral", "country_name", "region", "happiness_score").collect())
    assert staged == [(7, 'Say "Hi" Land', "North, Upper", Decimal("6.124")),
                      (8, "Plain", "South", None)]
    assert survey.survey_violations(df).count() == 0


def test_descendant_scan_and_append_sink(spark, tmp_path):
    from starhouse.sources.geo import read_xml_elements
    from starhouse.sources.storage import append_table

    # Made-up XML file with a country nested below another element.
    doc = ('<mondial><country car_code="A" memberships="org-UN"><name>Aland</name></country>'
           '<group><country car_code="B" memberships="org-X"><name>Borduria</name></country></group>'
           '</mondial>')
    path = tmp_path / "geo.xml"
    path.write_text(doc)
    found = read_xml_elements(spark, str(path), "country",
                              "_car_code string, _memberships string, name array<string>",
                              attribute="memberships", contains="org-")
    assert sorted(r._car_code for r in found.collect()) == ["A", "B"]

    table = str(tmp_path / "t")
    spark.createDataFrame([(1, "x", 2.5)], "id long, name string, v double").write.parquet(table)
    append_table(spark.createDataFrame([("y", 7)], "name string, id int"), table, ["id", "name"])
    assert sorted(tuple(r) for r in spark.read.parquet(table).collect()) == \
        [(1, "x", 2.5), (7, "y", None)]


def test_record_values_as_written(spark):
    from starhouse.sources import indicators

    # Made-up page: trailing zeros, an exponent, a null, and a record without a value key.
    body = ('[{"page":1},[{"indicator":{"id":"AG.LND.PRCP.MM","value":"Rain"},'
            '"country":{"id":"A","value":"Aland"},"date":"2015","value":534.0},'
            '{"indicator":{"id":"X"},"country":{"value":"B"},"date":"2014","value":7.1e-06},'
            '{"indicator":{"id":"X"},"country":{"value":"C"},"date":"2013","value":null},'
            '{"indicator":{"id":"X"},"country":{"value":"D"},"date":"2012","value":100.0040}]]')
    pages = spark.createDataFrame([(1, "p/worldbankPrecipitationCountries.json", None, body)],
                                  "page_id long, file_path string, fetched_at timestamp, body string")
    got = [(r.record_pos, r.value_text, r.value) for r in
           indicators.records(pages).orderBy("record_pos").collect()]
    assert [(p, t) for p, t, _ in got] == [(1, "534.0"), (2, "7.1e-06"), (3, None), (4, "100.0040")]
    assert [v for _, _, v in got] == [Decimal("534"), Decimal("0.0000071"), None, Decimal("100.004")]
    missing = body.replace(',"value":100.0040}', '}')
    pages2 = spark.createDataFrame([(2, "p/x.json", None, missing)],
                                   "page_id long, file_path string, fetched_at timestamp, body string")
    texts = [r.value_text for r in indicators.records(pages2).orderBy("record_pos").collect()]
    assert texts == ["534.0", "7.1e-06", None, None]


def test_country_rates_that_are_no_numbers_fail(spark):
    schema = ("names array<string>, populations array<string>, infant_mortality string, unemployment string, inflation string")
    rates = lambda *row: loads.country_rates(spark.createDataFrame([(["Dorne"], *row)], schema)).collect()
    found = rates(["7", " 50 "], None, " ", "-1.5")[0]
    assert (found.population, found.infant_mortality_pct, found.unemployment_pct) == (50, None, None)
    assert found.inflation_pct == Decimal("-1.5")
    for bad in ((["many"], None, None, None), (["50"], None, "4,5", None)):
        with pytest.raises(Exception, match="not a number"):
            rates(*bad)
