"""Shared fixtures: a local session and hand-written landing folders.

The feed contents below are invented for the tests: a few countries, an
organization list, seas, airports, survey rows and indicator pages, with
the odd cases the jobs must handle (padded and lower-cased names, missing
values, repeated and look-alike codes, nested populations, unmatched names).
"""

from __future__ import annotations

import datetime as dt
import os
import sys
import tempfile

import pytest
from pyspark.sql import SparkSession

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if REPO not in sys.path:
    sys.path.insert(0, REPO)

SURVEY_CSV = (
    "Country,Region,Happiness Rank,Happiness Score,Standard Error,Economy (GDP per Capita),"
    "Family,Health (Life Expectancy),Freedom,Trust (Government Corruption),Generosity,"
    "Dystopia Residual\n"
    "Aland,North,1,7.5,0.03411,1.2345,1.3,0.9,0.6,0.4,0.2,2.51738\n"
    " borduria ,North,2,7.0,0.04,1.1,1.2,0.8,0.5,0.3,0.1,2.4\n"
    "Brazil,South,3,7.0,0.05,0.9,1.1,0.7,0.4,0.2,,3.2\n"
    "Dorne,North,4,5.0,0.06,0.5,0.7,0.4,0.3,0.1,0.3,1.9\n"
    "Nowhere,South,5,4.0,0.07,0.2,0.3,0.2,0.1,0.1,0.1,1.5\n"
)

GEO_XML = """<?xml version="1.0" encoding="UTF-8"?>
<!DOCTYPE mondial SYSTEM "mondial.dtd">
<mondial>
  <country car_code="A" memberships="org-UN org-X">
    <name>Aland</name><name>Alandia</name>
    <population year="2011">200</population><population year="2001">100</population>
    <infant_mortality>3.5</infant_mortality><inflation>-1.5</inflation><unemployment>25.5</unemployment>
    <government>republic</government>
    <religion percentage="10">Sun</religion><religion percentage="80">Moon</religion>
    <language>Alish</language>
    <city><name>Atown</name><population>7</population></city>
  </country>
  <country car_code="B" memberships="org-UNESCO">
    <name>Borduria</name><population>300</population><inflation>4.5</inflation>
    <government>crown &amp; council</government><religion>Sun</religion>
  </country>
  <country car_code="BR" memberships="org-UN  org-X org-Y">
    <name>Brazil</name><population>500</population><unemployment>20</unemployment><religion>Moon</religion>
  </country>
  <country car_code="D"><name>Dorne</name><population>50</population><unemployment>4.5</unemployment><religion>Moon</religion></country>
  <country car_code="E" memberships="org-X"><name>Elbonia</name><population>9</population><unemployment>40</unemployment><religion>Star</religion></country>
  <country car_code="F"><name>Freedonia</name><population>8</population></country>
  <organization><name>Pact</name><members country="A BR"/><members country="BR ZZ"/></organization>
  <organization><name>Empty League</name></organization>
  <sea country="br D"><name>Grey Sea</name></sea>
  <river><name>Dropped</name></river>
  <airport iatacode="AAA" country="A"><name>A One</name><latitude>1.5</latitude><longitude>-2.5</longitude><elevation>10</elevation></airport>
  <airport iatacode="AAB" country="a"><name>A Two</name><latitude>1.6</latitude><longitude>-2.6</longitude></airport>
  <airport iatacode="BBB" country="B"><name>B One</name><latitude>3</latitude><longitude>4</longitude></airport>
  <airport iatacode="ZZZ" country="ZZ"><name>Orphan</name><latitude>0</latitude><longitude>0</longitude></airport>
</mondial>
"""

AIR_JSON = (
    '[{"page": 1}, [\n'
    '  {"indicator": {"id": "EN.ATM.PM25.MC.M3"}, "country": {"value": "Aland"}, "date": "2015", "value": 100.004},\n'
    '  {"indicator": {"id": "EN.ATM.PM25.MC.M3"}, "country": {"value": "Aland"}, "date": "2015", "value": 90},\n'
    '  {"indicator": {"id": "EN.ATM.PM25.MC.M3"}, "country": {"value": "Brazil"}, "date": "2015", "value": 100.005},\n'
    '  {"indicator": {"id": "EN.ATM.PM25.MC.M3"}, "country": {"value": "World"}, "date": "2015", "value": 120.5},\n'
    '  {"indicator": {"id": "EN.ATM.PM25.MC.M3"}, "country": {"value": "Dorne"}, "date": "2015", "value": null}]]'
)

RAIN_JSON = (
    '[{"page": 1}, [\n'
    '  {"indicator": {"id": "AG.LND.PRCP.MM"}, "country": {"value": "Aland"}, "date": "2015", "value": 600},\n'
    '  {"indicator": {"id": "AG.LND.PRCP.MM"}, "country": {"value": "Aland"}, "date": "2005", "value": 501},\n'
    '  {"indicator": {"id": "AG.LND.PRCP.MM"}, "country": {"value": "Aland"}, "date": "2004", "value": 99},\n'
    '  {"indicator": {"id": "AG.LND.PRCP.MM"}, "country": {"value": "Brazil"}, "date": "2015", "value": 1700.5}]]'
)

LOAD_TIME = dt.datetime(2024, 6, 1, 12, 0, 0)


@pytest.fixture(scope="session")
def spark():
    from starhouse.session import RECOMMENDED_CONF

    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    builder = SparkSession.builder.master("local[4]").appName("starhouse-tests")
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    session = (builder.config("spark.sql.shuffle.partitions", "4")
               .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
               .config("starhouse.warehouse.dir", f"{scratch}/warehouse")
               .config("spark.sql.warehouse.dir", f"{scratch}/catalog")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session


def write_feeds(spark, folder: str, documents=None, pages=None, survey_files=None) -> str:
    """Write a landing folder from (file name, text) pairs."""
    documents = documents if documents is not None else [("mondial.xml", GEO_XML)]
    pages = pages if pages is not None else [
        ("worldbankAirQualityCountries.json", AIR_JSON),
        ("worldbankPrecipitationCountries.json", RAIN_JSON)]
    survey_files = survey_files if survey_files is not None else [("happiness2015.csv", SURVEY_CSV)]
    spark.createDataFrame(
        [(i + 1, f"landing/geo/{name}", LOAD_TIME, body) for i, (name, body) in enumerate(documents)],
        "doc_id bigint, file_path string, fetched_at timestamp, body string",
    ).coalesce(1).write.parquet(f"{folder}/geo_documents.parquet")
    spark.createDataFrame(
        [(i + 1, f"landing/indicators/{i}/{name}", "X", "C", 1,
          LOAD_TIME + dt.timedelta(minutes=i), body) for i, (name, body) in enumerate(pages)],
        "page_id bigint, file_path string, indicator_code string, country_code string, "
        "page_no int, fetched_at timestamp, body string",
    ).coalesce(1).write.parquet(f"{folder}/indicator_pages.parquet")
    rows = []
    for name, text in survey_files:
        for n, line in enumerate(text.split("\n"), start=1):
            rows.append((len(rows) + 1, f"landing/survey/{name}", n, line))
    spark.createDataFrame(rows, "line_id bigint, file_path string, line_no int, line string") \
        .coalesce(1).write.parquet(f"{folder}/survey_lines.parquet")
    return folder


@pytest.fixture(scope="session")
def golden(spark):
    return write_feeds(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/feeds")


def rows(df, *cols):
    """Sorted tuples of the given columns."""
    data = [tuple(r[c] for c in cols) for r in df.collect()]
    return sorted(data, key=lambda t: tuple((x is None, str(x)) for x in t))


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]
