"""Find benchmark passages in documents.

A document is contaminated where it holds a window of consecutive words of a
benchmark item. Windows are found by a prefix-filtered join of shingles (short
word sequences): a window can only occur where its rarest shingle does, so that
one shingle is the only part of the window that needs joining. Rarity is counted
over all documents. A match gives the window's place in the document; it must
fit between the document's ends, and then all its words are compared.

The benchmark is the small, stated side: it is broadcast in blocks of bounded
size, and documents are neither moved nor regrouped.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .blocks import BLOCK_BYTES, through_blocks
from .cluster import prepare
from .words import ALPHANUMERIC, Words, split_words, text_chunks

SHINGLE = 3
STATE = "doc_id long, text string, n_words long, n_hit long, hit binary, items array<string>"


@dataclass
class Windows:
    """Distinct windows of some benchmark items: words, shingles and who has them."""
    words: list[bytes]          # joined by single spaces, lower case
    length: np.ndarray          # in words
    shingles: list[np.ndarray]  # hashes, by offset within the window
    items: list[list[str]]


def _joined(words: Words, data: np.ndarray, at: int, length: int) -> bytes:
    spans = zip(words.start[at:at + length], words.end[at:at + length])
    return b" ".join(data[a:b].tobytes().lower() for a, b in spans)


def item_windows(items: list[tuple[str, str]], window: int) -> Windows:
    """All windows of (item id, text) pairs; a shorter item is a window itself."""
    found: dict[bytes, int] = {}
    out = Windows([], np.zeros(0, int), [], [])
    lengths: list[int] = []
    for item_id, text in items:
        for _, offsets, data in text_chunks(pa.array([text], pa.string())):
            words = split_words(offsets, data, ALPHANUMERIC)
            n = len(words.hash)
            length = min(window, n)
            hashes = words.ngrams(min(SHINGLE, length)) if n else None
            for at in range(n - length + 1 if n else 0):
                key = _joined(words, data, at, length)
                if key not in found:
                    found[key] = len(out.words)
                    out.words.append(key)
                    lengths.append(length)
                    out.shingles.append(hashes[at:at + max(1, length - SHINGLE + 1)])
                    out.items.append([])
                if item_id is not None and item_id not in out.items[found[key]]:
                    out.items[found[key]].append(item_id)
    out.length = np.array(lengths, int)
    return out


def _shingle_sizes(windows: Windows) -> list[int]:
    return sorted({min(SHINGLE, int(n)) for n in windows.length})


def count_shingles(docs: DataFrame, windows: Windows) -> dict[int, int]:
    """How often each of the windows' shingles occurs in all documents."""
    wanted = np.unique(np.concatenate([*windows.shingles, np.zeros(0, np.uint64)]))
    sizes = _shingle_sizes(windows)
    shared = docs.sparkSession.sparkContext.broadcast(wanted)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = shared.value
        seen = np.zeros(len(wanted), np.int64)
        for batch in batches:
            for _, offsets, data in text_chunks(batch.column(0)):
                words = split_words(offsets, data, ALPHANUMERIC)
                for n in sizes:
                    at = _find(wanted, words.ngrams(n))
                    seen += np.bincount(at[at >= 0], minlength=len(wanted))
        some = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(seen[some])], ["at", "n"])

    if not len(wanted):
        return {}
    rows = docs.select("text").mapInArrow(count, "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).collect()
    return {int(wanted[r["at"]]): r["n"] for r in rows}


def _find(sorted_values: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Where each x stands in ``sorted_values``, or -1. The low 16 bits are looked
    up first, since few values of a text occur in the benchmark."""
    out = np.full(len(x), -1, np.int64)
    if not len(sorted_values):
        return out
    known = np.zeros(1 << 16, bool)
    known[(sorted_values & np.uint64(0xFFFF)).astype(np.int64)] = True
    maybe = np.flatnonzero(known[(x & np.uint64(0xFFFF)).astype(np.int64)])
    at = np.minimum(np.searchsorted(sorted_values, x[maybe]), len(sorted_values) - 1)
    same = sorted_values[at] == x[maybe]
    out[maybe[same]] = at[same]
    return out


class WindowIndex:
    """Windows by their rarest shingle: the prefix tokens of the join."""

    def __init__(self, windows: Windows, frequency: dict[int, int]):
        self.windows, self.sizes = windows, _shingle_sizes(windows)
        by_token: dict[int, list[tuple[int, int]]] = {}
        for k, shingles in enumerate(windows.shingles):
            offset, token = min(enumerate(shingles.tolist()), key=lambda s: (frequency.get(s[1], 0), s[1]))
            by_token.setdefault(token, []).append((offset, k))
        self.tokens = np.array(sorted(by_token), np.uint64)
        self.candidates = [by_token[int(t)] for t in self.tokens]

    def search(self, offsets: np.ndarray, data: np.ndarray) -> tuple[Words, np.ndarray, list[set[str]]]:
        """The words of a chunk, which of them are hit, and each text's items."""
        words = split_words(offsets, data, ALPHANUMERIC)
        hit = np.zeros(len(words.hash), bool)
        items: list[set[str]] = [set() for _ in range(len(offsets) - 1)]
        for n in self.sizes:
            at = _find(self.tokens, words.ngrams(n))
            for place in np.flatnonzero(at >= 0):
                text = int(np.searchsorted(words.first, place, "right")) - 1
                for offset, k in self.candidates[at[place]]:
                    start, length = place - offset, int(self.windows.length[k])
                    if start < words.first[text] or start + length > words.first[text + 1]:
                        continue
                    if _joined(words, data, start, length) == self.windows.words[k]:
                        hit[start:start + length] = True
                        items[text].update(self.windows.items[k])
        return words, hit, items


def _mark(batch: pa.RecordBatch, index: WindowIndex) -> pa.RecordBatch:
    counts, hit_counts, hits, items = [], [], [], []
    before = zip(batch.column("hit").to_pylist(), batch.column("items").to_pylist())
    for _, offsets, data in text_chunks(batch.column("text")):
        words, hit, found = index.search(offsets, data)
        counts += words.counts().tolist()
        for i, own in enumerate(found):
            earlier_hit, earlier_items = next(before)
            bits = np.packbits(hit[words.first[i]:words.first[i + 1]])
            if earlier_hit:
                bits |= np.frombuffer(earlier_hit, np.uint8)
            n = int(np.unpackbits(bits).sum())
            hit_counts.append(n)
            hits.append(bits.tobytes() if n else b"")
            items.append(sorted(own | set(earlier_items)))
    return pa.RecordBatch.from_arrays(
        [batch.column("doc_id"), batch.column("text"), pa.array(counts, pa.int64()), pa.array(hit_counts, pa.int64()),
         pa.array(hits, pa.binary()), pa.array(items, pa.list_(pa.string()))],
        ["doc_id", "text", "n_words", "n_hit", "hit", "items"])


def _item_blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[list[tuple[str, str]]]:
    """The benchmark's rows in blocks of bounded text size, fetched partition by
    partition; at least one block."""
    block, size = [], 0
    for row in benchmark.toLocalIterator():
        block.append((row["item_id"], row["text"]))
        size += len(row["text"])
        if size >= block_bytes:
            yield block
            block, size = [], 0
    yield block


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = 10, id_col: str = "doc_id",
                       text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text",
                       block_bytes: int = BLOCK_BYTES // 64) -> DataFrame:
    """Which benchmark items each document repeats, and how many of its words.

    Words are runs of ASCII letters, digits and anything beyond ASCII, compared
    without ASCII case. Any ``window`` consecutive words of an item count; an item
    with fewer is one window, and one without words can't occur. Returns (doc_id,
    n_words, n_hit, items): words in all, words inside any occurrence, and the ids
    of the items found as sorted strings. Null texts have no words; items that repeat
    under one id count once, items with a null id mark words but have no name.
    Other columns are ignored. An item's windows take about 64 times its text in memory,
    which ``block_bytes`` of text per broadcast allows for.
    """
    prepare(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    items = benchmark.select(F.col(item_col).cast("string").alias("item_id"), F.col(item_text_col).alias("text")) \
        .where("text is not null")

    def blocks() -> Iterator[WindowIndex]:
        for rows in _item_blocks(items, block_bytes):
            windows = item_windows(rows, window)
            yield WindowIndex(windows, count_shingles(texts, windows))

    none = F.lit(0).cast("long")
    rows = texts.select("*", none.alias("n_words"), none.alias("n_hit"), F.lit(b"").alias("hit"),
                        F.array().cast("array<string>").alias("items"))
    return through_blocks(rows, blocks(), _mark, STATE).select("doc_id", "n_words", "n_hit", "items")
