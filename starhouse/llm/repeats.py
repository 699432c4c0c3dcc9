"""Remove long strings that recur anywhere in a corpus.

Every byte covered by a string of ``length`` bytes that also starts somewhere else
goes. Strings are told apart as in suffix sorting by bucket-pointer refinement:
short byte groups have identifiers, and the identifier of a string twice as long
comes from those of its two halves, the second being the one at a later offset.
Each refinement reuses the identifiers of the one before.

Sorting all positions of a corpus would need many times its size. Instead:

1. Of the half-length strings inside each window of ``length`` bytes, the one with the
   smallest identifier is the window's anchor. Equal windows have equal anchors, and a
   run of about a hundred windows shares one. Runs are put in buckets by their
   anchor; a run alone in its bucket holds nothing that recurs.
2. Buckets are refined by the whole text under a run. If it occurs twice, so does
   every window of the run.
3. Runs at the edge of a recurring passage are left, a few hundredths of the text. They
   are cut into shorter runs, aligned by the anchor, and go through the same two steps:
   first sixteen windows at a time, then one by one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .cluster import Scratch, prepare, release
from .words import text_chunks

LENGTH = 400
_SPREAD, _MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)


def bucket_pointers(data: np.ndarray, length: int) -> list[np.ndarray]:
    """Identifiers of the strings of ``length`` bytes from each byte on, then those of
    half that length, a quarter, and so on. Only strings that end within the data count."""
    if length <= 8:
        padded = np.concatenate([data, np.zeros(8, np.uint8)])
        grams = np.ndarray(len(data), "<u8", padded, strides=(1,))
        return [grams & np.uint64((1 << 8 * length) - 1)]
    half = (length + 1) // 2
    shorter = bucket_pointers(data, half)
    ids = shorter[0] * _SPREAD
    later = shorter[0][length - half:]
    ids[:len(later)] += later
    ids ^= ids >> np.uint64(32)
    ids *= _MIX
    ids ^= ids >> np.uint64(29)
    return [ids, *shorter]


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` consecutive values (fewer at the end)."""
    n = len(values)
    padded = np.full((n // width + 2) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[:n] = values
    rows = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    back = np.minimum.accumulate(rows, axis=1).reshape(-1)
    return np.minimum(ahead[:n], back[width - 1:width - 1 + n])


def anchored_runs(offsets: np.ndarray, data: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """(first window, last window, anchor, anchor's identifier) of each run of windows
    in a chunk of texts."""
    halves = bucket_pointers(data, (length + 1) // 2)[0]
    half = (length + 1) // 2
    # The place in the low bits makes the leftmost of equal anchors the smallest.
    bits = np.uint64(max(1, int(len(data)).bit_length()))
    place = np.arange(len(data), dtype=np.uint64)
    anchor = sliding_min((halves >> bits << bits) | place, length - half + 1) & ((np.uint64(1) << bits) - np.uint64(1))
    full = np.flatnonzero(np.diff(offsets) >= length)
    edge = np.zeros(len(data) + 1, np.int8)
    edge[offsets[full]] += 1
    np.add.at(edge, offsets[full + 1] - length + 1, -1)
    inside = np.cumsum(edge[:-1], dtype=np.int8) > 0
    begins = inside.copy()
    begins[1:] &= (anchor[1:] != anchor[:-1]) | ~inside[:-1]
    begins[offsets[full]] = True
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | begins[1:]
    first, last = np.flatnonzero(begins), np.flatnonzero(ends)
    anchor = anchor[first].astype(np.int64)
    return first, last, anchor, halves[anchor]


def shorter_runs(data: np.ndarray, length: int, grain: int, first: np.ndarray, n: np.ndarray,
                 anchor: np.ndarray) -> tuple[np.ndarray, ...]:
    """Cut runs into pieces of up to ``grain`` windows whose distances to the anchor start
    at a multiple of it: (first, n, anchor, core, hull) of each piece. ``core`` identifies
    the text that all windows of a full piece share, ``hull`` the text under this one."""
    windows, halves = bucket_pointers(data, length)[:2]
    run = np.repeat(np.arange(len(n)), n)
    window = np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())
    step = (anchor[run] - window) // grain
    start = np.flatnonzero(np.r_[True, (run[1:] != run[:-1]) | (step[1:] != step[:-1])])
    count = np.diff(np.r_[start, len(window)])
    anchor, begin = anchor[run[start]], window[start]
    shared = anchor - step[start] * grain
    end = shared + length - grain + 1 - (length + 1) // 2
    core = halves[shared] * _SPREAD + halves[end]
    hull = (windows[begin] * _SPREAD + windows[begin + count - 1]) * _MIX + count.astype(np.uint64)
    return begin, count, anchor, core ^ (core >> np.uint64(31)), hull ^ (hull >> np.uint64(31))


GRAINS = (16, 1)
_KEY = ["doc", "part"]
_NAMES = ["doc", "part", "first", "n", "anchor", "core", "hull"]
_RUNS = "doc long, part int, first int, n int, anchor int, core long, hull long"


def _batch(doc, part, first, n, anchor, core, hull) -> pa.RecordBatch:
    number = lambda x, kind: pa.array(np.ascontiguousarray(x).astype(kind, copy=False))
    return pa.RecordBatch.from_arrays(
        [number(doc, np.int64), number(part, np.int32), number(first, np.int32), number(n, np.int32),
         number(anchor, np.int32), pa.array(core.view("<i8")), pa.array(hull.view("<i8"))], _NAMES)


def _runs(length: int):
    """The anchored runs of every text."""
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs, parts = (batch.column(k).to_numpy() for k in (0, 1))
            for row, offsets, data in text_chunks(batch.column(2)):
                first, last, anchor, core = anchored_runs(offsets, data, length)
                text = memoryview(data.tobytes())
                hull = [xxhash.xxh3_64_intdigest(text[a:b]) for a, b in zip(first.tolist(), (last + length).tolist())]
                of = np.searchsorted(offsets, first, "right") - 1
                yield _batch(docs[row + of], parts[row + of], first - offsets[of], last - first + 1,
                             anchor - offsets[of], core, np.array(hull, np.uint64))
    return emit


def _cut_runs(length: int, grain: int):
    """The runs listed with each text, cut into shorter ones."""
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                data = np.frombuffer(batch.column(2)[i].as_py(), np.uint8)
                runs = batch.column(3)[i].values
                pieces = shorter_runs(data, length, grain, *(runs.field(k).to_numpy().astype(np.int64) for k in range(3)))
                doc, part = (np.full(len(pieces[0]), batch.column(k)[i].as_py()) for k in (0, 1))
                yield _batch(doc, part, *pieces)
    return emit


def _keyed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(doc, part, text): the id, and a hash of the text that tells rows with equal ids apart."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(-(1 << 63)).cast("long")).alias("doc"),
                       F.hash(text).alias("part"), text.cast("binary").alias("text"))


def recurring_windows(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """(doc, part, spans) of documents with recurring strings; ``spans`` lists runs
    (first, n) of recurring windows by their first byte."""
    spark = docs.sparkSession
    found = []
    with Scratch(spark, "runs") as scratch:
        runs = scratch.keep(docs.where(F.octet_length("text") >= length).mapInArrow(_runs(length), _RUNS))
        for grain in (*GRAINS, None):
            # Stored first: a join with a table as it lies can be broadcast or split where one bucket is
            # far larger than the others, one with an aggregate by the same key can't.
            buckets = scratch.keep(
                runs.groupBy("core").agg(F.count(F.lit(1)).alias("members"), (F.min("hull") == F.max("hull")).alias("alike"))
                .where("members > 1").select("core", "alike"))
            shared = scratch.keep(runs.join(buckets, "core"))
            found.append(shared.where("alike").select(*_KEY, "first", "n"))
            release(spark)
            if grain is None:
                break  # single windows with a common core are alike
            mixed = shared.where(~F.col("alike"))
            hulls = scratch.keep(mixed.groupBy("core", "hull").agg(
                F.count(F.lit(1)).alias("members"), F.min(F.struct("first", "n", "anchor", *_KEY)).alias("run")))
            whole = hulls.where("members > 1").select("core", "hull")
            found.append(mixed.join(whole, ["core", "hull"]).select(*_KEY, "first", "n"))
            # One run of each kind will do to find its windows elsewhere.
            edges = hulls.select("run.*").groupBy(*_KEY).agg(F.collect_list(F.struct("first", "n", "anchor")).alias("runs"))
            runs = scratch.keep(docs.join(edges, _KEY).select(*_KEY, "text", "runs").mapInArrow(_cut_runs(length, grain), _RUNS))
            release(spark)
        spans = reduce(DataFrame.unionByName, found)
        spans = spans.groupBy(*_KEY).agg(F.collect_list(F.struct("first", "n")).alias("spans")).checkpoint()
    release(spark)
    return spans


def _cut(length: int):
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                text, spans = batch.column(1)[i].as_py(), batch.column(2)[i]
                kept, gone, n_spans = text, 0, 0
                if spans.is_valid:
                    first, n = (spans.values.field(k).to_numpy().astype(np.int64) for k in range(2))
                    edge = np.zeros(len(text) + 1, np.int64)
                    np.add.at(edge, first, 1)
                    np.add.at(edge, first + n - 1 + length, -1)
                    drop = np.cumsum(edge[:-1]) > 0
                    kept = np.frombuffer(text, np.uint8)[~drop].tobytes()
                    gone, n_spans = int(drop.sum()), int(drop[0]) + int((drop[1:] & ~drop[:-1]).sum())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(i, 1), pa.array([len(text)], pa.int64()), pa.array([gone], pa.int64()),
                     pa.array([n_spans], pa.int64()), pa.array([kept], pa.binary())],
                    ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])
    return emit


def drop_recurring_strings(docs: DataFrame, length: int = LENGTH, id_col: str = "doc_id",
                           text_col: str = "text") -> DataFrame:
    """Each document without the bytes covered by recurring strings.

    Texts are UTF-8 bytes and strings never cross documents. Returns (doc_id, n_bytes,
    n_removed, n_spans, kept): the bytes before, those removed, the unbroken runs they
    form, and what is left, joined (as bytes, since a cut can fall inside a character).
    A null text is empty, a null id comes back null, and repeated rows repeat each
    other's strings. Other columns are ignored.
    """
    if length < 16:
        raise ValueError("strings must have at least 16 bytes")
    prepare(docs.sparkSession)
    texts = _keyed(docs, id_col, text_col)
    spans = recurring_windows(texts, length)
    cut = texts.join(spans, _KEY, "left").select("doc", "text", "spans").mapInArrow(
        _cut(length), "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
    return cut.withColumn("doc_id", F.when(F.col("doc_id") != -(1 << 63), F.col("doc_id")))
