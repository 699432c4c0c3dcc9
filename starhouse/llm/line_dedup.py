"""Drop lines that recur across many documents.

Lines are counted once over the corpus by a 128-bit hash of their key. The
recurring ones go into a lookup made of shards: each shard is a minimal perfect
hash, which gives every key its own place in arrays without storing the keys,
plus the arrays themselves: a fingerprint to recognise the key, the number of
documents, and the document that keeps the line. Documents probe these arrays
where they are, so no line is ever joined or moved. Where the checkpoint folder is a
mounted one, shards are files there that tasks map into memory; Python workers can't
read other stores, so there the shards are broadcast in blocks.
"""

from __future__ import annotations

import os
import pickle
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyarrow import feather
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .blocks import BLOCK_BYTES, through_blocks
from .cluster import prepare, scratch_folder
from .words import mix

WHITE_SPACE = b" \t\n\x0b\x0c\r"
SHARD_KEYS = 200_000
KEY_BYTES = 40  # of a key in the lookup: fingerprint, count, keeper, and its part of the hash


def line_keys(text: bytes, min_chars: int) -> list[bytes | None]:
    """Each line's key (stripped, ASCII in lower case), or None if it is shorter
    than ``min_chars`` code points."""
    out = []
    for line in text.lower().split(b"\n"):
        key = line.strip(WHITE_SPACE)
        long = len(key) >= min_chars and (len(key) >= 4 * min_chars or len(key.decode("utf-8", "replace")) >= min_chars)
        out.append(key if long else None)
    return out


def _hashed(keys: list[bytes]) -> np.ndarray:
    """Two 64-bit hashes per key: one finds its place, the other recognises it."""
    return np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, keys)), "<u8").reshape(-1, 2)


class PerfectHash:
    """A minimal perfect hash over distinct 64-bit numbers.

    Keys that hash to a bit of their own settle on the first level; the others
    try again on the next, smaller one. A key's place is the rank of its bit.
    """

    def __init__(self, keys: np.ndarray, room: float = 2.0):
        self.levels: list[np.ndarray] = []
        left = keys
        while len(left):
            if len(self.levels) == 200:
                raise ValueError("two keys have the same hash")
            size = int(len(left) * room) + 1
            at = self._slot(left, len(self.levels), size)
            alone = np.bincount(at, minlength=size) == 1
            self.levels.append(alone)
            left = left[~alone[at]]
        self.before = np.cumsum([0] + [int(x.sum()) for x in self.levels])
        self.ranks = [np.cumsum(x, dtype=np.int32) - 1 for x in self.levels]

    @staticmethod
    def _slot(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(keys + np.uint64(level * 0x9E3779B9 + 1)) % np.uint64(size)).astype(np.int64)

    def places(self, keys: np.ndarray) -> np.ndarray:
        """The place of each key; any place or -1 for a number that isn't one."""
        out = np.full(len(keys), -1, np.int64)
        left = np.arange(len(keys))
        for level, bits in enumerate(self.levels):
            at = self._slot(keys[left], level, len(bits))
            hit = bits[at]
            out[left[hit]] = self.before[level] + self.ranks[level][at[hit]]
            left = left[~hit]
        return out


class LineLookup:
    """One shard: the perfect hash and the arrays that it indexes."""

    def __init__(self, finder: np.ndarray, fingerprint: np.ndarray, documents: np.ndarray, keeper: np.ndarray):
        self.hash = PerfectHash(finder)
        order = np.argsort(self.hash.places(finder))
        self.fingerprint, self.documents, self.keeper = fingerprint[order], documents[order], keeper[order]

    def probe(self, finder: np.ndarray, fingerprint: np.ndarray) -> np.ndarray:
        """The place of each line in the arrays, -1 where it isn't a recurring one."""
        if not len(self.fingerprint):
            return np.full(len(finder), -1)
        at = self.hash.places(finder)
        return np.where((at >= 0) & (self.fingerprint[at] == fingerprint), at, -1)


def write_shard(shard: LineLookup, path: str) -> None:
    """Store a shard so that its arrays can be used where they lie in the file. The file
    appears when it is complete, whichever attempt of a task ends first."""
    arrays = []
    rest = pickle.dumps(shard, protocol=5, buffer_callback=arrays.append)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    part = f"{path}-{uuid.uuid4().hex}"
    table = pa.table({"part": pa.array([rest, *(bytes(a.raw()) for a in arrays)], pa.large_binary())})
    feather.write_feather(table, part, compression="uncompressed")
    os.replace(part, path)


@lru_cache(maxsize=256)
def mapped_shard(path: str) -> LineLookup:
    """A stored shard. Only the pages that are probed are read, and workers share them."""
    rest, *arrays = (part.as_buffer() for part in feather.read_table(path, memory_map=True)["part"])
    return pickle.loads(rest, buffers=arrays)


def mounted(folder: str) -> str | None:
    """The path of a folder that Python can open, None for one in another store."""
    return folder.removeprefix("file:") if folder.startswith("file:") else None


def recurring_lines(docs: DataFrame, min_chars: int, min_docs: int) -> DataFrame:
    """(finder, fingerprint, documents, keeper) of each line key found in at least
    ``min_docs`` documents; ``keeper`` is the largest id among them."""
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 512):
                ids, keys = [], []
                part = batch.slice(start, 512)
                for doc_id, text in zip(part.column(0).to_pylist(), part.column(1)):
                    own = {k for k in line_keys(text.as_py() or b"", min_chars) if k is not None}
                    keys += own
                    ids += [doc_id] * len(own)
                h = _hashed(keys).view("<i8")
                yield pa.RecordBatch.from_arrays([pa.array(h[:, 0]), pa.array(h[:, 1]), pa.array(ids, pa.int64())],
                                                 ["finder", "fingerprint", "doc_id"])

    return (docs.select("doc_id", F.col("text").cast("binary").alias("text"))
            .mapInArrow(emit, "finder long, fingerprint long, doc_id long")
            .groupBy("finder", "fingerprint")
            .agg(F.count(F.lit(1)).alias("documents"), F.max("doc_id").alias("keeper"))
            .where(F.col("documents") >= min_docs))


def _lookups(lines: DataFrame, block_bytes: int) -> Iterator[dict]:
    """The lookup: shards cut by hash and built on the executors. It is one block of paths,
    or, without a mounted folder, blocks of at most about ``block_bytes``, fetched one at a time."""
    total = lines.count()
    n_shards = max(1, -(-total // SHARD_KEYS))
    per_block = max(1, block_bytes // (SHARD_KEYS * KEY_BYTES))
    folder = mounted(scratch_folder(lines.sparkSession, "lines"))

    def build(table: pa.Table) -> pa.Table:
        column = lambda name, kind: table.column(name).to_numpy().view(kind)
        shard = LineLookup(column("finder", "<u8"), column("fingerprint", "<u8"),
                           column("documents", "<i8"), table.column("keeper").to_numpy())
        k = table.column("shard")[0].as_py()
        if folder:
            write_shard(shard, f"{folder}/{k}")
        return pa.table({"shard": [k], "lookup": pa.array([b"" if folder else pickle.dumps(shard)], pa.binary())})

    sharded = lines.withColumn("shard", F.pmod("fingerprint", F.lit(n_shards)))
    built = sharded.groupBy("shard").applyInArrow(build, "shard long, lookup binary")
    if folder:
        yield {"n_shards": n_shards, "shards": {r["shard"]: f"{folder}/{r['shard']}" for r in built.collect()}}
        return
    built = built.checkpoint()
    for first in range(0, n_shards, per_block):
        rows = built.where(F.col("shard").between(first, first + per_block - 1)).collect()
        shards = {r["shard"]: pickle.loads(r["lookup"]) for r in rows}
        yield {"n_shards": n_shards, "shards": shards}


STATE = "doc_id long, text string, n_lines int, dropped array<boolean>"


def _mark_lines(min_chars: int):
    """The step that marks the lines of each document that one block drops."""
    def step(batch: pa.RecordBatch, block: dict) -> pa.RecordBatch:
        counts, marks = [], []
        for start in range(0, len(batch), 512):
            part = batch.slice(start, 512)
            ids = part.column(0).to_numpy(zero_copy_only=False)
            keys = [line_keys(t.as_py() or b"", min_chars) for t in part.column(1).cast(pa.binary())]
            sizes = np.array([len(k) for k in keys])
            line = np.array([i for i, k in enumerate(k for own in keys for k in own) if k is not None], np.int64)
            h = _hashed([k for own in keys for k in own if k is not None])
            owner = np.repeat(np.arange(len(keys)), sizes)
            drop = np.zeros(sizes.sum(), bool)
            shard = h[:, 1].view("<i8") % block["n_shards"]
            for k in np.unique(shard):
                if k in block["shards"]:
                    lookup, of = block["shards"][k], np.flatnonzero(shard == k)
                    lookup = mapped_shard(lookup) if isinstance(lookup, str) else lookup
                    at = lookup.probe(h[of, 0], h[of, 1])
                    found = at >= 0
                    of, at = of[found], at[found]
                    drop[line[of]] = lookup.keeper[at] != ids[owner[line[of]]]
            bounds = np.cumsum(sizes) - sizes
            any_dropped = np.logical_or.reduceat(drop, bounds)
            for i, earlier in enumerate(part.column(3).to_pylist()):
                own = drop[bounds[i]:bounds[i] + sizes[i]] if any_dropped[i] else None
                if earlier:
                    own = np.array(earlier) | (own if own is not None else False)
                marks.append(own if own is not None else [])
            counts.append(sizes)
        counts = np.concatenate(counts) if counts else np.zeros(0)
        return pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(counts, pa.int32()), pa.array(marks, pa.list_(pa.bool_()))],
            ["doc_id", "text", "n_lines", "dropped"])
    return step


def drop_recurring_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5, id_col: str = "doc_id",
                         text_col: str = "text", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Each document without the lines that recur across the corpus.

    Lines are split at line feeds and compared without outer white space and
    ASCII case. A line of at least ``min_chars`` code points found in at least
    ``min_docs`` documents stays only in the one with the largest id, with all its
    copies there. Returns (doc_id, n_lines, n_dropped, kept): the number of lines
    before, how many went, and the text that is left. A null text is one empty
    line. A null id counts as smaller than all others and comes back null;
    rows with the same id count as documents of their own but keep a line
    together. Other columns are ignored.
    """
    prepare(docs.sparkSession)
    no_id = F.lit(-(1 << 63)).cast("long")
    texts = docs.select(F.coalesce(F.col(id_col).cast("long"), no_id).alias("doc_id"),
                        F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    lines = recurring_lines(texts, min_chars, min_docs).checkpoint()
    rows = texts.select("*", F.lit(0).alias("n_lines"), F.array().cast("array<boolean>").alias("dropped"))
    marked = through_blocks(rows, _lookups(lines, block_bytes), _mark_lines(min_chars), STATE)
    rest = F.array_join(F.filter(F.split("text", "\n"), lambda _, i: ~F.get("dropped", i)), "\n")
    return marked.select(
        F.when(F.col("doc_id") != no_id, F.col("doc_id")).alias("doc_id"), F.col("n_lines").cast("long").alias("n_lines"),
        F.size(F.filter("dropped", lambda x: x)).cast("long").alias("n_dropped"),
        F.when(F.size("dropped") == 0, F.col("text")).otherwise(rest).alias("kept"))
