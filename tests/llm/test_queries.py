"""The queries over stored tables: digests, flags and held-out documents."""

from __future__ import annotations

import os
import zlib

import plain
import pytest
from conftest import data_dir

from starhouse.llm import queries, sharding, warc
from starhouse.llm.cluster import scratch_folder


@pytest.fixture(scope="module")
def folder():
    return os.path.join(data_dir(), "sf0.001")


@pytest.fixture(scope="module")
def rows(spark, folder):
    return [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]


def found(df) -> set:
    return {tuple(r) for r in df.collect()}


def held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


def test_kept_texts_are_told_by_their_digest(spark, folder, rows):
    lines = {(d, n, gone, plain.sha(kept)) for d, n, gone, kept in plain.recurring_lines(rows)}
    assert found(queries.recurring_lines(spark, folder)) == lines
    strings = {(d, n, gone, spans, plain.sha(kept)) for d, n, gone, spans, kept in plain.recurring_strings(rows)}
    assert found(queries.recurring_strings(spark, folder)) == strings


def test_leaked_items_are_told_by_their_digest(spark, folder, rows):
    items = [tuple(r) for r in spark.read.parquet(f"{folder}/benchmark.parquet").select("item_id", "text").collect()]
    expected = {(d, n, hit, len(of), plain.sha(",".join(map(str, of))), hit > 0) for d, n, hit, of in plain.contamination(rows, items)}
    assert found(queries.benchmark_leaks(spark, folder)) == expected and any(r[5] for r in expected)


def test_languages_of_held_out_documents(spark, folder):
    table = spark.read.parquet(f"{folder}/documents.parquet")
    lang = {r.doc_id: r.lang for r in table.select("doc_id", "lang").collect()}
    got = queries.document_languages(spark, folder).collect()
    assert len(got) == len(lang) and all(r.held_out == held_out(r.doc_id) and 0 <= r.score <= 1 for r in got)
    judged = [r for r in got if r.held_out and lang[r.doc_id] and r.lang_pred != "und"]
    assert sum(r.lang_pred == lang[r.doc_id] for r in judged) >= 0.9 * len(judged) > 0


def test_every_document_has_the_shard_of_its_slot(spark, folder, rows):
    got = queries.shard_placement(spark, folder).collect()
    assert len(got) == len(rows) and len({r.doc_id for r in got}) == len(rows)
    of_slot = {}
    assert all(of_slot.setdefault(r.slot, r.shard) == r.shard for r in got)
    unnamed = spark.createDataFrame([(None, "a", "x"), (None, "b", "x"), (3, None, "x")], "doc_id long, text string, shard string")
    placed = sharding.assign_shards(unnamed, sharding.shard_names(8)).collect()
    assert len(placed) == 3 and all(r.shard in sharding.shard_names(8) for r in placed)


def test_archive_of_no_pages_and_of_pages_with_other_columns(spark):
    schema = "page_id long, url string, html string, digest string, payload string"
    for rows in ([], [(1, "u", "é" * 3_000_000, "x", "y"), (2, None, "é" * 3_000_000, "x", "y")]):
        path = scratch_folder(spark, "archive")
        warc.write_archive(spark.createDataFrame(rows, schema), path)
        back = {r.page_id: (r.record_type, r.payload_bytes) for r in warc.read_archive(spark, path).collect()}
        assert back == {r[0]: (("response", "revisit")[k], 6_000_000) for k, r in enumerate(rows)}
