"""The watch over indicator requests against plain Python, with late pages and restarts."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile
from collections import defaultdict
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import Row

from starhouse.plans.warehouse import Warehouse
from starhouse.streaming.fetch_watch import CHANGED, OVERDUE, PATIENCE, RequestWatch, watch_indicator_fetches

PAGE_SCHEMA = ("page_id bigint, file_path string, indicator_code string, country_code string, "
               "page_no int, fetched_at timestamp, body string")
START = dt.datetime(2024, 1, 1)


def _answer(body):
    try:
        doc = json.loads(body, parse_float=Decimal, parse_int=Decimal)
    except ValueError:
        return None
    if not (isinstance(doc, list) and len(doc) > 1 and isinstance(doc[1], list)):
        return None
    return frozenset(((r.get("country") or {}).get("id"), r.get("date"), r.get("value")) for r in doc[1])


def _plain(pages):
    requests = defaultdict(list)
    for p in pages:
        requests[p["indicator_code"], p["country_code"], p["page_no"]].append((p["fetched_at"], _answer(p["body"])))
    newest = max(p["fetched_at"] for p in pages)
    want = {}
    for request, fetched in requests.items():
        answers = [(at, a) for at, a in fetched if a is not None]
        last = max((at for at, _ in answers), default=None)
        want[request] = (len(fetched), len(fetched) - len(answers), len({a for _, a in answers}), last,
                         last is None or newest - last > PATIENCE)
    return want


def _found(df):
    rows = df.collect()
    assert len({r[:3] for r in rows}) == len(rows)
    return {tuple(r[:3]): tuple(r[3:]) for r in rows}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_feeds(spark, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    want = _plain(pq.read_table(f"{folder}/indicator_pages.parquet").to_pylist())
    assert _found(watch_indicator_fetches(spark, folder)) == want


def _page(value, country="MR", more=""):
    return '[{"page": 1}, [{"country": {"id": "%s"}, "date": "2015", "value": %s}%s]]' % (country, value, more)


def test_late_pages_and_restarts(spark):
    """Made-up pages land in three rounds, the second one late."""
    rounds = [
        [("A", 0, _page("90")), ("A", 1, _page("90.0")), ("A", 2, _page("9E1", more=', {"country": {"id": "MR"}, "date": "2015", "value": 90.00}')),
         ("B", 3, _page("0")), ("B", 4, "not JSON"), ("C", 5, '[{"message": []}]'), ("D", 50, _page("null")), ("E", 100, _page('"90"'))],
        [("D", -400, _page("7")), ("F", -300, _page("-0.50")), ("A", -1, "[{}, []]")],
        [("A", 101, _page("91")), ("D", 140, _page("-0.0")), ("B", 140, '[{}, null]')],
    ]
    feeds = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landed = []
    for round_of_pages in rounds:
        rows = [(len(landed) + k, "landing/x.json", "X", country, 1, START + dt.timedelta(days=day), body)
                for k, (country, day, body) in enumerate(round_of_pages)]
        spark.createDataFrame(rows, PAGE_SCHEMA).repartition(2).write.mode("append").parquet(f"{feeds}/indicator_pages.parquet")
        names = [c.split()[0] for c in PAGE_SCHEMA.split(", ")]
        landed += [dict(zip(names, r)) for r in rows]
        assert _found(watch_indicator_fetches(spark, feeds, max_files_per_batch=1)) == _plain(landed)
    assert _found(watch_indicator_fetches(spark, feeds)) == _plain(landed)

    reports = spark.read.parquet(f"{Warehouse.for_feeds(spark, feeds).root}/streams/watch_indicator_fetches/out").collect()
    # B is reported by its timer: its next page comes later, and is no answer.
    assert [r.fetches for r in reports if r.country_code == "B" and r.event == OVERDUE] == [2]
    assert {r.country_code for r in reports if r.event == CHANGED} == {"A", "D"}


class _Answers(dict):
    """The stored answers of one request, with a count of the calls for them."""
    calls = 0

    def containsKey(self, key):
        self.calls += 1
        return key in self

    def updateValue(self, key, value):
        self.calls += 1
        self[key] = value


class _Request:
    """Stands in for the state of one request, its timers and the watermark."""

    def __init__(self):
        self.counts, self.answers = None, _Answers()

    def getValueState(self, *_):
        return self

    def getMapState(self, *_):
        return self.answers

    def exists(self):
        return self.counts is not None

    def get(self):
        return self.counts

    def update(self, counts):
        self.counts = counts

    def registerTimer(self, at):
        pass

    deleteTimer = registerTimer

    def getCurrentWatermarkInMs(self):
        return 0


def test_stored_answers_are_asked_for_only_when_answers_differ():
    """Made-up answers "a" to "c"; every one counts once, also when it comes back."""
    state, watch = _Request(), RequestWatch(PATIENCE)
    watch.init(state)

    def versions(*answers):
        pages = iter([Row(page_us=k, answer=a) for k, a in enumerate(answers)])
        return next(watch.handleInputRows(("X", "A", 1), pages, state)).versions

    assert versions(None, "a", "a") == 1
    assert versions("a") == 1
    assert state.answers.calls == 0
    assert versions("b", "a", "b") == 2
    assert versions("a", "c", "b") == 3
