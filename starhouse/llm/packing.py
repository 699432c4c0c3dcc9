"""Pack tokenised documents into training sequences of a fixed length.

Packing looks only at lengths, of which there are no more than a sequence has tokens. So
the best-fit plan is made on their histogram: from long to short, all pieces of a length go
to the fullest sequences that still take them, many at a time. The plan lists slots, each a
range of pieces of one length and the sequences they go to, and its size doesn't depend on
the number of documents. Pieces are numbered within their length, first within a task
and then across tasks, and take the slot that holds their number.
"""

from __future__ import annotations

import functools
import json
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .cluster import prepare, scratch_folder

SEQUENCE_TOKENS = 1024
END_ID = 2
CHARACTERS_AT_ONCE = 1 << 20

# What a byte-level tokenizer takes as one word: a contraction's ending, letters, digits or
# other signs with the space before them, or white space up to the last before a word.
WORD = r"'(?:s|t|re|ve|m|ll|d)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Longer white space than the pattern's search can take.
GAP = regex.compile(r"\p{White_Space}{65536,}")


def byte_signs() -> dict[str, int]:
    """The sign that stands for each byte in the vocabulary of a byte-level tokenizer:
    printable Latin-1 for itself, the others in order from U+0100 on."""
    plain = [b for b in range(256) if chr(b).isprintable() and b not in (0x20, 0xA0)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


class TextEncoder:
    """Token ids of texts, as 32-bit little-endian numbers, by a byte-level BPE definition
    whose ids follow the order of its merges. Names of special tokens are ordinary text."""

    def __init__(self, definition: str):
        known = json.loads(definition)
        split = known["pre_tokenizer"] or {}
        if known["model"]["type"] != "BPE" or split.get("type") != "ByteLevel" or split["add_prefix_space"] or known["normalizer"]:
            raise ValueError("only byte-level BPE without a prefix space or normalisation can be used")
        byte, special = byte_signs(), {t["content"] for t in known["added_tokens"]}
        ranks = {bytes(byte[c] for c in token): k for token, k in known["model"]["vocab"].items() if token not in special}
        self.words = tiktoken.Encoding("words", pat_str=WORD, mergeable_ranks=ranks, special_tokens={})
        self.whole = tiktoken.Encoding("whole", pat_str=r"(?s).+", mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> bytes:
        """The ids of a text. A gap before a word ends one sign early, as words take a space along."""
        ids, at = [], 0
        for gap in GAP.finditer(text) if len(text) > 65536 else ():
            end = gap.end() - (gap.end() < len(text))
            ids += self.words.encode_ordinary(text[at:gap.start()]) + self.whole.encode_ordinary(text[gap.start():end])
            at = end
        rest = self.words.encode_ordinary(text[at:])
        return np.array(ids + rest if ids else rest, "<u4").tobytes()


@functools.lru_cache(maxsize=1)
def text_encoder(definition: str) -> TextEncoder:
    """One encoder for all tasks of a Python worker."""
    return TextEncoder(definition)


def _grouped(column: pa.Array) -> Iterator[list[str]]:
    """Texts in groups of about ``CHARACTERS_AT_ONCE``."""
    group, size = [], 0
    for text in column:
        group.append(text.as_py() or "")
        size += len(group[-1])
        if size > CHARACTERS_AT_ONCE:
            yield group
            group, size = [], 0
    if group:
        yield group


def token_pieces(docs: DataFrame, tokenizer_file: str, sequence_tokens: int = SEQUENCE_TOKENS, end_id: int = END_ID,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document as tokens, cut into pieces that fit a sequence.

    A document's tokens are those of its text, then ``end_id``, so a null or empty text is one
    token. Longer documents than ``sequence_tokens`` are cut so that all pieces but the first
    are full. Returns (doc_id, piece, start, length, ids); ``ids`` are 32-bit little-endian
    numbers. ``tokenizer_file``, a byte-level BPE definition of a megabyte or two, is read on the
    driver. Repeated rows and ids are kept as they are, and other columns are ignored.
    """
    prepare(docs.sparkSession)
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(definition.value)
        for batch in batches:
            row = 0
            for texts in _grouped(batch.column(1)):
                rows, pieces, starts, ids = [], [], [], []
                for k, text in enumerate(texts):
                    tokens = encoder.encode(text) + end
                    n = len(tokens) // 4
                    cuts = [0, *range(n % sequence_tokens or min(n, sequence_tokens), n, sequence_tokens), n]
                    rows += [row + k] * (len(cuts) - 1)
                    pieces += range(len(cuts) - 1)
                    starts += cuts[:-1]
                    ids += [tokens[4 * a:4 * b] for a, b in zip(cuts, cuts[1:])]
                row += len(texts)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(rows)), pa.array(pieces, pa.int32()), pa.array(starts, pa.int64()),
                     pa.array([len(i) // 4 for i in ids], pa.int64()), pa.array(ids, pa.binary())],
                    ["doc_id", "piece", "start", "length", "ids"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(cut, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, piece int, start long, "
                                "length long, ids binary")


def plan_slots(counts: dict[int, int], sequence_tokens: int = SEQUENCE_TOKENS) -> list[tuple[int, int, int, int, int, int]]:
    """Best fit for ``counts[length]`` pieces of each length, from long to short.

    Returns slots (length, first, until, sequence, each, offset): the pieces of this length
    numbered from ``first`` to before ``until`` go to consecutive sequences from ``sequence`` on,
    ``each`` to one, side by side from ``offset``."""
    slots, used = [], 0
    room = defaultdict(list)  # free tokens -> (first sequence, number of sequences)
    for length in sorted(counts, reverse=True):
        placed, count = 0, counts[length]
        for free in range(length, sequence_tokens + 1):
            each = free // length
            while placed < count and (free == sequence_tokens or room[free]):
                sequence, n = (used, -(-(count - placed) // each)) if free == sequence_tokens else room[free].pop()
                full = min(n, (count - placed) // each)
                rest = min(count - placed - full * each, each) if full < n else 0
                for first, sequences, pieces in ((sequence, full, each), (sequence + full, int(rest > 0), rest)):
                    if sequences:
                        slots.append((length, placed, placed + sequences * pieces, first, pieces, sequence_tokens - free))
                        placed += sequences * pieces
                        room[free - pieces * length].append((first, sequences))
                left = n - full - (rest > 0)
                if free == sequence_tokens:
                    used += n
                elif left:
                    room[free].append((sequence + n - left, left))
    return slots


def _numbered(pieces: DataFrame) -> DataFrame:
    """``pieces`` with the task that wrote each and its number among those of equal length there."""
    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(1, np.int64)
        for batch in batches:
            length = batch.column("length").to_numpy()
            if not len(length):
                continue
            seen = np.pad(seen, (0, max(0, int(length.max()) + 1 - len(seen))))
            order = np.argsort(length, kind="stable")
            ordered = length[order]
            first = np.searchsorted(ordered, ordered)
            turn = np.empty(len(length), np.int64)
            turn[order] = np.arange(len(length)) - first + seen[ordered]
            seen += np.bincount(length, minlength=len(seen))
            yield batch.append_column("_turn", pa.array(turn))

    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return pieces.mapInArrow(number, f"{columns}, _turn long").withColumn("_task", F.spark_partition_id())


def pack_sequences(pieces: DataFrame, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` with the sequence of each (``sequence_id``) and its ``offset`` there.

    Only the column ``length`` is looked at; it must lie between 1 and ``sequence_tokens``.
    Pieces of a sequence follow each other without gaps from 0 on, and only its end stays
    empty. An empty table gives an empty one.
    """
    spark = pieces.sparkSession
    prepare(spark)
    # Written once: numbers must not change when a lost task runs again.
    path = scratch_folder(spark, "pieces")
    _numbered(pieces).write.parquet(path)
    stored = spark.read.parquet(path)
    per_task = stored.groupBy("_task", "length").agg(F.count(F.lit(1)).alias("n"))
    counts = {r[0]: r[1] for r in per_task.groupBy("length").agg(F.sum("n")).collect()}
    if counts and not 1 <= min(counts) <= max(counts) <= sequence_tokens:
        raise ValueError(f"pieces must have 1 to {sequence_tokens} tokens")
    slots = spark.createDataFrame(plan_slots(counts, sequence_tokens),
                                  "length long, first long, until long, sequence long, each long, offset long")
    plan = slots.groupBy("length").agg(F.sort_array(F.collect_list(F.struct("first", "until", "sequence", "each", "offset"))).alias("slots"))
    before = F.coalesce(F.sum("n").over(Window.partitionBy("length").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    # The few slots that a task's pieces of one length take.
    taken = (per_task.withColumn("before", before).join(plan, "length")
             .select("_task", "length", "before", F.filter("slots", lambda s: (s["until"] > F.col("before")) & (
                 s["first"] < F.col("before") + F.col("n"))).alias("slots")))
    number = F.col("before") + F.col("_turn")
    slot = F.element_at(F.filter("slots", lambda s: s["until"] > number), 1)
    within = F.col("number") - F.col("slot.first")
    return (stored.join(taken, ["_task", "length"]).withColumn("slot", slot).withColumn("number", number)
            .select(*[F.col(f"`{c}`") for c in pieces.columns],
                    (F.col("slot.sequence") + F.floor(within / F.col("slot.each"))).cast("long").alias("sequence_id"),
                    (F.col("slot.offset") + F.pmod(within, F.col("slot.each")) * F.col("length")).alias("offset")))
