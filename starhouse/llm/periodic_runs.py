"""Find and fold stretches of words that repeat with a period, as left by broken generators.

The words of a text are sorted by what follows them (a suffix array), with the length
that neighbours have in common (LCP). Suffixes that share exactly ``d`` words form an LCP
interval of depth ``d``, split into children by the next word. If a suffix at ``p`` and the
one at ``p + d`` lie in different children, the ``d`` words at ``p`` stand there twice and the
next word breaks the repetition: a branching square. Only the suffixes of the smaller
child are looked up, each by its place in the array, so all intervals together take
n log n lookups and no tree is built. Rotating a square to the left as long as words
agree gives the whole run, and squares of several periods that end as the same run are
merged into the one with the smallest.

Texts are handled a few hundred kilobytes at a time; every word counts as a letter of its
text's own alphabet, so nothing is found across texts. A task's memory follows its
longest text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .cluster import prepare
from .words import NOT_SPACE, Words, mix, split_words, text_chunks

LEAST_WORDS, LEAST_EXPONENT = 6, 4
LOOKUPS_AT_ONCE = 1 << 20

_BYTES = np.arange(256)
_IS_CAPITAL = (_BYTES >= ord("A")) & (_BYTES <= ord("Z"))
_CASE = np.where(NOT_SPACE, np.where(_IS_CAPITAL, ord("1"), ord("0")), _BYTES).astype(np.uint8)


def letters(offsets: np.ndarray, data: np.ndarray) -> tuple[Words, np.ndarray]:
    """The words of a chunk and a number for each, equal only for equal words of one
    text. Word hashes ignore case, so the pattern of capitals is hashed as well."""
    words = split_words(offsets, data)
    case = split_words(offsets, _CASE[data]).hash
    text = words.text_of().astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return words, mix(mix(words.hash + text) + case)


def sorted_suffixes(letter: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """The suffix array, by prefix doubling, and for each power of two the ranks of the
    strings of that many letters from each place on (0 past the end)."""
    n = len(letter)
    suffixes = np.argsort(letter, kind="stable")
    ranks = [np.zeros(n + 1, np.int32)]
    ordered = letter[suffixes]
    begins = np.r_[True, ordered[1:] != ordered[:-1]]
    ranks[0][suffixes] = np.maximum.accumulate(np.where(begins, np.arange(1, n + 1), 0))
    while not begins.all():
        rank, width = ranks[-1], 1 << (len(ranks) - 1)
        open_ = np.flatnonzero(~(begins & np.r_[begins[1:], True]))
        at = suffixes[open_]
        key = rank[at].astype(np.int64) * (n + 1) + rank[np.minimum(at + width, n)]
        order = np.argsort(key, kind="stable")
        suffixes[open_], key = at[order], key[order]
        begins[open_] = np.r_[True, key[1:] != key[:-1]]
        refined = rank.copy()
        first = np.maximum.accumulate(np.where(begins[open_], open_ + 1, 0))
        refined[suffixes[open_]] = first
        ranks.append(refined)
    return suffixes, ranks


def common_length(ranks: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many letters the suffixes at ``a`` and ``b`` have in common."""
    n, length = len(ranks[0]) - 1, np.zeros(len(a), np.int64)
    for k in range(len(ranks) - 1, -1, -1):
        same = ranks[k][np.minimum(a + length, n)] == ranks[k][np.minimum(b + length, n)]
        length += same.astype(np.int64) << k
    return length


def common_length_before(ranks: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many letters before ``a`` agree with those before ``b``, for ``a < b``."""
    length = np.zeros(len(a), np.int64)
    for k in range(len(ranks) - 1, -1, -1):
        left, right = (x - length - (1 << k) for x in (a, b))
        same = (left >= 0) & (ranks[k][np.maximum(left, 0)] == ranks[k][np.maximum(right, 0)])
        length += same.astype(np.int64) << k
    return length


def _nearest(lcp: np.ndarray, nodes: np.ndarray, step: int, equal: bool) -> np.ndarray:
    """For each of ``nodes``, the nearest place in direction ``step`` with a smaller LCP,
    or with ``equal`` one no larger. Places skip along what others have found."""
    near = np.arange(len(lcp)) + step
    while len(nodes):
        there = lcp[near[nodes]]
        nodes = nodes[(there > lcp[nodes]) if equal else (there >= lcp[nodes])]
        near[nodes] = near[near[nodes]]
    return near


def branching_squares(suffixes: np.ndarray, lcp: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(start, period) of every square whose next letter breaks the repetition.
    ``lcp[i]`` belongs to the suffixes ``i - 1`` and ``i``, with -1 at both ends."""
    n = len(suffixes)
    place = np.empty(n, np.int64)
    place[suffixes] = np.arange(n)
    # Each node splits its interval in two: the child that ends before it and all later ones.
    nodes = np.flatnonzero(lcp > 0)
    low, high = _nearest(lcp, nodes, -1, True)[nodes], _nearest(lcp, nodes, 1, False)[nodes] - 1
    on_left = nodes - low <= high - nodes + 1
    first = np.where(on_left, low, nodes)
    size = np.where(on_left, nodes - low, high - nodes + 1)
    other, end = np.where(on_left, nodes, low), np.where(on_left, high, nodes - 1)
    starts, periods = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    total = np.r_[0, np.cumsum(size)]
    for lookup in range(0, total[-1], LOOKUPS_AT_ONCE):
        each = np.arange(lookup, min(lookup + LOOKUPS_AT_ONCE, total[-1]))
        node = np.searchsorted(total, each, "right") - 1
        at, depth = suffixes[first[node] + each - total[node]], lcp[nodes[node]]
        for start, partner in ((at, at + depth), (at - depth, at - depth)):
            inside = np.flatnonzero((partner >= 0) & (partner < n))
            found = place[partner[inside]]
            inside = inside[(found >= other[node[inside]]) & (found <= end[node[inside]])]
            starts.append(start[inside])
            periods.append(depth[inside])
    return np.concatenate(starts), np.concatenate(periods)


def find_runs(letter: np.ndarray, least: int = LEAST_WORDS, exponent: int = LEAST_EXPONENT) -> tuple[np.ndarray, ...]:
    """(start, length, period) of the runs of at least ``least`` letters and ``exponent``
    (two or more) periods, by start, then period."""
    if not len(letter):
        return (np.zeros(0, np.int64),) * 3
    suffixes, ranks = sorted_suffixes(letter)
    lcp = np.full(len(letter) + 1, -1, np.int64)
    lcp[1:-1] = common_length(ranks, suffixes[:-1], suffixes[1:])
    start, period = branching_squares(suffixes, lcp)
    end = start + 2 * period
    start = start - common_length_before(ranks, start, start + period)
    order = np.lexsort((period, end, start))
    start, end, period = start[order], end[order], period[order]
    own = np.r_[True, (start[1:] != start[:-1]) | (end[1:] != end[:-1])][:len(start)]
    own &= end - start >= np.maximum(least, exponent * period)
    start, end, period = start[own], end[own], period[own]
    order = np.lexsort((period, start))
    return start[order], (end - start)[order], period[order]


def _fold(words: Words, offsets: np.ndarray, data: np.ndarray, kept: np.ndarray) -> pa.Array:
    """The kept words of each text, joined by one space."""
    at = np.flatnonzero(kept)
    text = words.text_of()[at]
    edge = np.zeros(len(data) + 1, np.int8)
    edge[words.start[at]] += 1
    # A word that isn't its text's last takes along the white space behind it.
    more = np.r_[text[1:] == text[:-1], False][:len(at)]
    np.add.at(edge, words.end[at] + more, -1)
    spaced = data.copy()
    spaced[words.end[at[more]]] = ord(" ")
    inside = np.cumsum(edge[:-1], dtype=np.int8) > 0
    ends = np.r_[0, np.cumsum(inside)][offsets].astype(np.int64)
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(ends), pa.py_buffer(spaced[inside])).cast(pa.string())


def _described(least: int, exponent: int):
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, offsets, data in text_chunks(batch.column(1)):
                words, letter = letters(offsets, data)
                start, length, period = find_runs(letter, least, exponent)
                edge = np.zeros(len(letter) + 1, np.int64)
                np.add.at(edge, start + period, 1)
                np.add.at(edge, start + length, -1)
                kept = np.cumsum(edge[:-1]) == 0
                of = np.searchsorted(words.first, start, "right") - 1
                runs = pa.StructArray.from_arrays(
                    [pa.array(x) for x in (start - words.first[of], length, period)], ["start", "length", "period"])
                lists = pa.ListArray.from_arrays(
                    pa.array(np.searchsorted(start, words.first).astype(np.int32)), runs)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, len(offsets) - 1), pa.array(words.counts().astype(np.int64)), lists,
                     _fold(words, offsets, data, kept)], ["doc_id", "n_words", "runs", "collapsed"])
    return emit


def collapse_runs(docs: DataFrame, least: int = LEAST_WORDS, exponent: int = LEAST_EXPONENT, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """The periodic runs of every document, and its text with one period of each.

    Words are runs without white space, compared as written. A run is a longest stretch of
    words that repeats with its smallest period, at least ``exponent`` times (2 or more)
    and over at least ``least`` words. Returns (doc_id, n_words, runs, collapsed): ``runs`` lists
    (start, length, period) in words, by start, then period; ``collapsed`` joins by one space all
    words but those that lie behind the first period of a run. Null and empty texts have no
    runs and collapse to an empty text. Rows are handled one by one, whatever their ids;
    an empty table gives an empty one, and other columns are ignored.
    """
    if exponent < 2:
        raise ValueError("a run repeats at least twice")
    prepare(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(_described(least, exponent), f"doc_id {kind}, n_words long, "
                           "runs array<struct<start: long, length: long, period: long>>, collapsed string")
