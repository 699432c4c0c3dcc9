"""Watching the requests behind the indicator pages.

The state of a request is a few counts, its newest answer and, once answers differ, the
digests of all of them: most requests are answered once, and each call for state takes
longer than what is done with it. A timer in the time of the pages reports a request that stays
without an answer, even when no page of it ever lands again.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterator

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from ..sources import indicators, landed
from .feeds import _paths, _read_batches, _run, _stream_of, _write_batch

REQUEST = ["indicator_code", "country_code", "page_no"]
PATIENCE = _dt.timedelta(days=90)

# What a report says has happened.
FETCHED, CHANGED, OVERDUE = "fetched", "answer changed", "overdue"

_COUNTS = "fetches bigint, failures bigint, versions bigint, last_answer_us bigint, last_answer string, last_page_us bigint"
REPORT_SCHEMA = ("indicator_code string, country_code string, page_no int, event string, overdue boolean, "
                 "fetches bigint, failures bigint, versions bigint, last_answer_us bigint, last_page_us bigint")

_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


class RequestWatch(StatefulProcessor):
    """Reports a request after each batch with pages of it, and when it becomes overdue."""

    def __init__(self, patience: _dt.timedelta):
        self._patience_ms = patience // _dt.timedelta(milliseconds=1)

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._handle = handle
        self._counts = handle.getValueState("counts", _COUNTS)
        self._answers = handle.getMapState("answers", "digest string", "seen boolean")

    def _due_ms(self, last_answer_us: int) -> int:
        """The first whole millisecond at which that answer is surely too old."""
        return last_answer_us // 1000 + self._patience_ms + 1

    def _is_new(self, answer: str, versions: int, newest: tuple | None) -> bool:
        """Whether none of the ``versions`` answers so far is this one; notes it if so. A
        single answer is the newest one and stands with the counts only."""
        if versions == 1:
            if answer == newest[1]:
                return False
            self._answers.updateValue((newest[1],), (True,))
        elif versions and self._answers.containsKey((answer,)):
            return False
        if versions:
            self._answers.updateValue((answer,), (True,))
        return True

    def _report(self, key: tuple, event: str, overdue: bool, counts: tuple) -> Row:
        fetches, failures, versions, last_answer_us, _, last_page_us = counts
        return Row(indicator_code=key[0], country_code=key[1], page_no=key[2], event=event, overdue=overdue,
                   fetches=fetches, failures=failures, versions=versions, last_answer_us=last_answer_us,
                   last_page_us=last_page_us)

    def handleInputRows(self, key, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        before = tuple(self._counts.get() or (0, 0, 0, None, None, None))
        fetches, failures, versions, *newest, last_page = before
        newest = tuple(newest) if newest[0] is not None else None
        for row in rows:
            fetches += 1
            last_page = row.page_us if last_page is None else max(last_page, row.page_us)
            if row.answer is None:
                failures += 1
                continue
            versions += self._is_new(row.answer, versions, newest)
            newest = max(newest or (row.page_us, row.answer), (row.page_us, row.answer))
        counts = (fetches, failures, versions, *(newest or (None, None)), last_page)
        self._counts.update(counts)

        overdue = newest is None
        if newest:
            due = self._due_ms(newest[0])
            overdue = due <= timerValues.getCurrentWatermarkInMs()
            if before[3] != newest[0]:
                if before[3] is not None:
                    self._handle.deleteTimer(self._due_ms(before[3]))
                if not overdue:
                    self._handle.registerTimer(due)
        changed = before[4] is not None and before[4] != newest[1]
        yield self._report(key, CHANGED if changed else FETCHED, overdue, counts)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        yield self._report(key, OVERDUE, True, tuple(self._counts.get()))

    def close(self) -> None:
        pass


def request_reports(pages: DataFrame, patience: _dt.timedelta = PATIENCE) -> DataFrame:
    """The stream of reports on a stream of pages, late pages included."""
    # Only the watermark follows fetched_at: without that column behind it no page is too late.
    fetched = (indicators.parsed_pages(pages.withColumn("fetched_at", F.col("fetched_at").cast("timestamp")))
               .withWatermark("fetched_at", "0 seconds")
               .select(*REQUEST, F.unix_micros("fetched_at").alias("page_us"), indicators.answer_digest().alias("answer")))
    return fetched.groupBy(*REQUEST).transformWithState(
        RequestWatch(patience), REPORT_SCHEMA, outputMode="Update", timeMode="EventTime")


def requests_now(reports: DataFrame, patience: _dt.timedelta = PATIENCE) -> DataFrame:
    """Where each request stands by its last report, and whether it is overdue by the newest page of all."""
    last = reports.groupBy(*REQUEST).agg(F.max(F.struct("fetches", "failures", "versions", "last_answer_us")).alias("last"))
    newest_page = reports.agg(F.max("last_page_us")).first()[0]
    too_old = F.col("last.last_answer_us") < F.lit(newest_page).cast("bigint") - patience // _dt.timedelta(microseconds=1)
    return last.select(*REQUEST, "last.fetches", "last.failures", "last.versions",
                       F.timestamp_micros("last.last_answer_us").alias("last_answer_at"),
                       F.coalesce(too_old, F.lit(True)).alias("overdue"))


def watch_indicator_fetches(spark: SparkSession, feeds_dir: str, patience: _dt.timedelta = PATIENCE,
                            max_files_per_batch: int | None = None) -> DataFrame:
    """Watch pages as they land; returns where every request stands. The reports written on the
    way stay in the job's output folder, one folder a batch, which a replayed batch replaces."""
    paths = _paths(spark, feeds_dir, "watch_indicator_fetches")
    pages = _stream_of(spark, feeds_dir, landed.INDICATOR_PAGES, max_files_per_batch)
    store = spark.conf.get(_STORE_SETTING)
    spark.conf.set(_STORE_SETTING, _STORE)  # the one with timers and keyed maps; a query keeps what it started with
    try:
        query = (request_reports(pages, patience).writeStream.outputMode("update")
                 .foreachBatch(lambda batch, batch_id: _write_batch(batch, paths["out"], batch_id))
                 .option("checkpointLocation", paths["checkpoint"]).trigger(availableNow=True).start())
    finally:
        spark.conf.set(_STORE_SETTING, store)
    _run(query)
    return requests_now(_read_batches(spark, paths["out"], REPORT_SCHEMA), patience)
