"""Near duplicates: a Jaccard join of documents by their word n-grams.

Overlaps are a product of the sparse document by n-gram matrix with itself. Most of
it is never formed:

* Documents with equal n-gram sets are one row of the matrix.
* A pair alike enough must share one of its rarest n-grams: of n, all but the
  required overlap plus one. Only those columns are kept; rarity is estimated over all
  documents.
* Columns with the same first document are one column.
* Each row has a parity sketch, a bit per group of n-grams. Two rows differ in at least as
  many n-grams as their sketches in bits, which, like their sizes, bounds the overlap
  from above. Pairs below the required overlap are discarded there; exact overlaps
  are counted only for the others.

Columns can be long. First every document of a column is compared with one of them
alone, which links most families of copies. The rest of the product is computed in
blocks of documents, and only for pairs not yet connected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .cluster import prepare, release
from .components import connected_components
from .words import split_words, text_chunks

BLOCK = 128
_SKETCH_BITS = 16


def ngram_sets(column: pa.Array, n: int) -> Iterator[np.ndarray]:
    """The sorted distinct word n-gram hashes of each text; a text of fewer words has
    its whole sequence as the only one."""
    for _, offsets, data in text_chunks(column):
        words = split_words(offsets, data)
        grams = words.ngrams(n)
        for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
            if b - a >= n:
                own = np.sort(grams[a:b - n + 1])
                keep = np.ones(len(own), bool)
                np.not_equal(own[1:], own[:-1], out=keep[1:])
                yield own[keep]
            elif b > a:
                yield np.array([xxhash.xxh3_64_intdigest(words.hash[a:b].tobytes())], np.uint64)
            else:
                yield np.zeros(0, np.uint64)


def _frequencies(texts: DataFrame, n: int) -> np.ndarray:
    """About how often n-grams occur, by the leading bits of their hash."""
    shift = np.uint64(64 - _SKETCH_BITS)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(1 << _SKETCH_BITS, np.int64)
        for batch in batches:
            for _, offsets, data in text_chunks(batch.column(0)):
                grams = split_words(offsets, data).ngrams(n)
                seen += np.bincount((grams[grams != 0] >> shift).astype(np.int64), minlength=len(seen))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(seen))), pa.array(seen)], ["at", "n"])

    out = np.zeros(1 << _SKETCH_BITS, np.int64)
    for at, n_seen in texts.select("text").mapInArrow(count, "at long, n long").groupBy("at").agg(F.sum("n")).collect():
        out[at] = n_seen
    return out


def parity_sketch(grams: np.ndarray) -> bytes:
    """A bit per group of n-grams, set if the set holds an odd number of them."""
    bits = 1 << max(6, int(4 * len(grams)).bit_length())
    return np.packbits(np.bincount((grams & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1).tobytes()


def _fold(sketches: np.ndarray) -> np.ndarray:
    half = sketches.shape[-1] // 2
    return sketches[..., :half] ^ sketches[..., half:]


def may_match(size_a, size_b, differing, percent: int):
    """Whether sets of these sizes that differ in at least ``differing`` members can
    have a similarity of ``percent``."""
    alike = percent * np.maximum(size_a, size_b) <= 100 * np.minimum(size_a, size_b)
    return alike & ((100 + percent) * differing <= (100 - percent) * (size_a + size_b))


def _rows(n: int, percent: int, frequency):
    """Each document's size, set digest, rarest n-grams and sketch."""
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, shift = frequency.value, np.uint64(64 - _SKETCH_BITS)
        for batch in batches:
            sizes, digests, rare, sketches = [], [], [], []
            for grams in ngram_sets(batch.column(1), n):
                size = len(grams)
                sizes.append(size)
                digests.append(xxhash.xxh3_128_digest(grams.tobytes()))
                prefix = size - -(-percent * size // 100) + 1 if size else 0
                order = np.argsort(seen[(grams >> shift).astype(np.int64)], kind="stable")[:prefix]
                rare.append(grams[order].view("<i8"))
                sketches.append(parity_sketch(grams))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                 pa.array(rare, pa.list_(pa.int64())), pa.array(sketches, pa.binary())],
                ["doc", "size", "digest", "rare", "sketch"])
    return emit


def _sketches_allow(percent: int):
    """Keep the pairs whose sizes and sketches leave room for the overlap."""
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = [batch.column(k).to_numpy() for k in ("size_a", "size_b")]
            differing = np.zeros(len(batch), np.int64)
            for i, (x, y) in enumerate(zip(batch.column("sketch_a"), batch.column("sketch_b"))):
                x, y = (np.frombuffer(s.as_py(), np.uint8) for s in (x, y))
                if min(len(x), len(y)) * 2 < max(len(x), len(y)):
                    continue  # their sizes differ too much
                x, y = (_fold(s) if len(s) > min(len(x), len(y)) else s for s in (x, y))
                differing[i] = int(np.bitwise_count(x ^ y).sum())
            keep = may_match(*size, differing, percent)
            yield batch.select(["a", "b"]).filter(pa.array(keep))
    return emit


def _block_pairs(percent: int):
    """The pairs of a block product that may match and aren't connected yet."""
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.zeros((0, 2), np.int64)]
            for members in batch.column(0):
                rows = members.values
                doc, size, label = (rows.field(k).to_numpy() for k in ("doc", "size", "component"))
                sketches = rows.field("sketch").to_pylist()
                length = np.array([len(s) for s in sketches])
                for width in np.unique(length):
                    own = np.flatnonzero(length == width)
                    x = np.frombuffer(b"".join(sketches[i] for i in own), np.uint8).reshape(len(own), width)
                    wide = np.flatnonzero(length == 2 * width)
                    y = _fold(np.frombuffer(b"".join(sketches[i] for i in wide), np.uint8).reshape(len(wide), 2 * width))
                    other, y = np.concatenate([own, wide]), np.concatenate([x, y])
                    for i, k in enumerate(own):
                        differing = np.bitwise_count(y ^ x[i]).sum(axis=1, dtype=np.int64)
                        ok = may_match(size[k], size[other], differing, percent) & (label[other] != label[k])
                        pair = np.stack([np.full(ok.sum(), doc[k]), doc[other[ok]]], axis=1)
                        found.append(np.sort(pair, axis=1))
            pairs = np.unique(np.concatenate(found), axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])
    return emit


def _overlaps(percent: int):
    """Count exact overlaps: one set with the sets of its partners."""
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("set_a"), batch.column("set_b")):
                x, y = (np.frombuffer(s.as_py(), np.uint64) for s in (x, y))
                at = np.minimum(np.searchsorted(x, y), len(x) - 1)
                both = int((x[at] == y).sum())
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))
    return emit


def _verified(pairs: DataFrame, texts: DataFrame, n: int, percent: int) -> DataFrame:
    """The pairs (a, b) of documents that are as similar as asked."""
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 256):
                part = batch.slice(start, 256)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([s.tobytes() for s in ngram_sets(part.column(1), n)], pa.binary())], ["doc", "grams"])

    wanted = pairs.select(F.col("a").alias("doc")).unionByName(pairs.select(F.col("b").alias("doc"))).distinct()
    grams = texts.join(wanted, "doc", "left_semi").select("doc", "text").mapInArrow(sets, "doc long, grams binary").checkpoint()
    both = (pairs.join(grams.select(F.col("doc").alias("a"), F.col("grams").alias("set_a")), "a")
            .join(grams.select(F.col("doc").alias("b"), F.col("grams").alias("set_b")), "b"))
    return both.mapInArrow(_overlaps(percent), "a long, b long").checkpoint()


def link_documents(texts: DataFrame, rows: DataFrame, n: int, percent: int, block: int = BLOCK) -> DataFrame:
    """Enough links (a, b) between distinct n-gram sets to connect all that are
    connected by similar pairs."""
    spark = texts.sparkSession
    tokens = rows.select("doc", F.explode("rare").alias("gram"))
    shared = (tokens.groupBy("gram").agg(F.count(F.lit(1)).alias("members"), F.min("doc").alias("first"))
              .where("members > 1").select("gram", "first"))
    columns = tokens.join(shared, "gram").where("doc <> first").select("first", "doc").distinct().checkpoint()
    release(spark)

    def sketched(name: str, side: str) -> DataFrame:
        return rows.select(F.col("doc").alias(name), F.col("size").alias(f"size{side}"), F.col("sketch").alias(f"sketch{side}"))

    stars = (columns.select(F.col("first").alias("a"), F.col("doc").alias("b"))
             .join(sketched("a", "_a"), "a").join(sketched("b", "_b"), "b")
             .mapInArrow(_sketches_allow(percent), "a long, b long").checkpoint())
    links = _verified(stars, texts, n, percent)
    release(spark)

    labels = connected_components(links)
    labelled = (columns.join(labels.withColumnRenamed("node", "doc"), "doc", "left")
                .withColumn("component", F.coalesce("component", "doc")).checkpoint())
    unsettled = (labelled.groupBy("first").agg(F.count(F.lit(1)).alias("members"), F.min("component").alias("low"), F.max("component").alias("high"))
                 .where("low < high").select("first", F.ceil(F.col("members") / block).cast("int").alias("parts")))
    part = F.pmod(F.xxhash64("doc"), F.col("parts")).cast("int")
    # A document meets every part of its column: once as a row of the product, once as a column.
    blocks = (labelled.join(unsettled, "first").join(sketched("doc", ""), "doc")
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
              .groupBy("first", F.least(part, "other").alias("i"), F.greatest(part, "other").alias("j"))
              .agg(F.collect_list(F.struct("doc", "size", "component", "sketch")).alias("docs")))
    rest = blocks.select("docs").mapInArrow(_block_pairs(percent), "a long, b long").distinct().checkpoint()
    release(spark)
    return links.unionByName(_verified(rest, texts, n, percent))


def near_duplicates(docs: DataFrame, percent: int = 80, n: int = 5, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """The group of near duplicates of every document.

    Words are runs without white space, compared without ASCII case. Two documents are
    linked when their sets of ``n``-word sequences have a Jaccard similarity of at least
    ``percent`` (50 to 100); a group is what links connect. Returns (doc_id, n_shingles,
    component_id), the latter being the smallest id of the group. Null texts and
    texts without words have no sequences and stand alone. Null ids come back null. Rows
    that share an id count as one document, linked by any of their texts. Other columns are ignored,
    and an empty table gives an empty one. Below 50 % sketches of linked documents could be too
    far apart in size to be compared, so such calls are refused.
    """
    if not 50 <= percent <= 100:
        raise ValueError("percent must lie between 50 and 100")
    spark = docs.sparkSession
    prepare(spark)
    no_id = F.lit(-(1 << 63)).cast("long")
    texts = docs.select(F.coalesce(F.col(id_col).cast("long"), no_id).alias("doc"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    frequency = spark.sparkContext.broadcast(_frequencies(texts, n))
    described = texts.mapInArrow(_rows(n, percent, frequency),
                                 "doc long, size long, digest binary, rare array<long>, sketch binary").checkpoint()
    sizes = described.select("doc", "size", "digest").checkpoint()
    sets = sizes.where("size > 0").groupBy("digest").agg(F.min("doc").alias("doc"))
    rows = (described.where("size > 0").join(sets.select("doc"), "doc", "left_semi")
            .select("doc", "size", "rare", "sketch").checkpoint())
    del described
    release(spark)

    groups = connected_components(link_documents(texts, rows, n, percent))
    of_set = (sets.join(groups.withColumnRenamed("node", "doc"), "doc", "left")
              .select("digest", F.coalesce("component", "doc").alias("component")))
    known = F.when(F.col("size") > 0, F.col("component")).otherwise(F.col("doc"))
    return (sizes.join(of_set, "digest", "left")
            .select(F.nullif("doc", no_id).alias("doc_id"), F.col("size").alias("n_shingles"), F.nullif(known, no_id).alias("component_id")))
