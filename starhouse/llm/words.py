"""Vectorised word and n-gram hashing over Arrow text columns.

Texts are taken as UTF-8 bytes straight from the Arrow buffers, a few hundred
kilobytes at a time, so a task's memory follows its longest text and not its
batch. Every word gets a 64-bit hash from a prefix sum of weighted byte codes;
n-grams combine the hashes of consecutive words. ASCII capitals count as
lower case. Hashes depend only on the words, never on where they stand.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 19

_SPACE = np.isin(np.arange(256), [0x20, 9, 10, 11, 12, 13])
# Bytes that make up a word: everything but white space ...
NOT_SPACE = ~_SPACE
# ... or only digits, ASCII letters and whatever lies beyond ASCII.
ALPHANUMERIC = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_MIX = np.uint64(0xBF58476D1CE4E5B9)


def _byte_codes() -> np.ndarray:
    codes = np.random.default_rng(20240607).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    codes[ord("A"):ord("Z") + 1] = codes[ord("a"):ord("z") + 1]
    return codes


_CODES = _byte_codes()
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _position_weights(n: int) -> tuple[np.ndarray, np.ndarray]:
    """base**i and base**-i for i < n (modulo 2**64), kept for the next chunk."""
    if len(_powers[0]) < n:
        size = max(n, CHUNK_BYTES + 1)
        for k, step in enumerate((_BASE, _INVERSE)):
            steps = np.full(size, step, np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps, dtype=np.uint64)
    return _powers[0][:n], _powers[1][:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = (h ^ (h >> np.uint64(31))) * _MIX
    return h ^ (h >> np.uint64(29))


def text_chunks(column: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, byte offsets, bytes) of consecutive rows of at most ``limit``
    bytes together; a longer text comes alone. Null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    n = len(column)
    if n == 0:
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + n + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < n:
        end = int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1
        end = min(max(end, row + 1), n)
        yield row, offsets[row:end + 1] - offsets[row], data[offsets[row]:offsets[end]]
        row = end


@dataclass
class Words:
    """The words of a chunk: byte ranges, hashes, and each text's first word
    (``first[i]:first[i + 1]`` are the words of text i)."""
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts())

    def ngrams(self, n: int) -> np.ndarray:
        """Hash of the n words from each word on; 0 where the text ends before."""
        out = np.zeros(len(self.hash), np.uint64)
        if len(self.hash) < n:
            return out
        h = self.hash[:len(self.hash) - n + 1].copy()
        for j in range(1, n):
            h = h * _BASE + self.hash[j:len(self.hash) - n + 1 + j]
        out[:len(h)] = mix(h) | np.uint64(1)
        last = np.repeat(self.first[1:], self.counts())
        out[np.arange(len(out)) + n > last] = 0
        return out


def split_words(offsets: np.ndarray, data: np.ndarray, letters: np.ndarray = NOT_SPACE) -> Words:
    """Find and hash the words (runs of ``letters``) of each text of a chunk."""
    n = len(data)
    inside = np.zeros(n + 2, bool)
    inside[1:-1] = letters[data]
    before, after = inside[:-2].copy(), inside[2:].copy()
    filled = offsets[1:] > offsets[:-1]
    before[offsets[:-1][filled]] = False
    after[offsets[1:][filled] - 1] = False
    start = np.flatnonzero(inside[1:-1] & ~before)
    end = np.flatnonzero(inside[1:-1] & ~after) + 1
    weights, inverse = _position_weights(n + 1)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_CODES[data] * weights[:n], out=sums[1:], dtype=np.uint64)
    hashes = mix((sums[end] - sums[start]) * inverse[start])
    return Words(start, end, hashes, np.searchsorted(start, offsets))
