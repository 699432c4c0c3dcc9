"""Periodic runs, source audits and packed sequences against plain versions."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
import plain
import pytest
from tokenizers import Tokenizer

from starhouse.llm import divergence, packing, periodic_runs

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


def invented_texts() -> list[str | None]:
    """Made-up texts with stretches that repeat, and odd ones."""
    rng = random.Random(3)
    words = ["Lorem", "lorem", "ipsum", "do", "loré", "жж"]
    texts = [" ".join(rng.choices(words[:k], k=rng.randint(0, 60))) for k in (1, 2, 3, 6) for _ in range(40)]
    for k in range(60):
        head, cycle = (" ".join(rng.choices(words, k=rng.randint(1, 9))) for _ in range(2))
        texts.append(f"  {head} " + f"{cycle}\t\n" * rng.randint(2, 9) + head)
    return texts + [None, "", " \n ", "one", " ", "ab " * 50_000, "x" * 900_000, texts[70], texts[70]]


@pytest.fixture(scope="module")
def rows():
    return list(enumerate(invented_texts())) + [(None, "a a a a a a b"), (7, "a a a a a a b")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    data = [(d, t, 1, "x", 2, 3) for d, t in rows]
    return spark.createDataFrame(data, "doc_id long, text string, start long, runs string, length long, piece int").repartition(3)


def test_every_run_is_found():
    rng = random.Random(1)
    for _ in range(1500):
        words = rng.choices(range(rng.choice([1, 2, 2, 3, 5])), k=rng.randint(0, 60))
        for least, exponent in ((6, 4), (2, 2)):
            found = periodic_runs.find_runs(np.array(words, np.uint64), least, exponent)
            assert list(zip(*[x.tolist() for x in found])) == plain.runs(words, least, exponent)


def test_runs_of_documents(docs, rows):
    got = periodic_runs.collapse_runs(docs)
    rows = [r for r in rows if len(r[1] or "") < 100_000]
    found = [(r.doc_id, r.n_words, tuple(tuple(x) for x in r.runs), r.collapsed) for r in got.collect()]
    long = {r[0]: r for r in found if r[1] > 1000 or len(r[3]) > 100_000}
    assert sorted(r[1:3] for r in long.values()) == [(1, ()), (50_000, ((0, 50_000, 1),))]
    assert {r for r in found if r[0] not in long} == plain.collapsed(rows)
    assert len(found) == docs.count() and periodic_runs.collapse_runs(docs.limit(0)).count() == 0


@pytest.mark.parametrize("least_docs, top", [(30, 50), (3, 4), (10 ** 6, 50)])
def test_source_audit(spark, least_docs, top):
    rng = random.Random(4)
    words = ["Uno", "uno", "due", "tré", "ж", "a1b", "x-y"] + [f"w{chr(97 + k)}" for k in range(26)]
    data = [(" ".join(rng.choices(words[k % 5:], k=rng.randint(0, 30))), ("it", "fr", None, "")[k % 4], ("s1", "s2", None, "é", "z")[k * k % 5])
            for k in range(500)]
    data += [(None, "it", "s9"), ("", "nn", "only"), ("9 ?", "nn", "other"), data[0], data[0], ("uno " * 3000, "fr", "s2")]
    docs = spark.createDataFrame([(*r, 1, "x") for r in data], "text string, lang string, source string, rank int, term string")
    got = [tuple(r) for r in divergence.audit_sources(docs.repartition(3), least_docs, top).collect()]
    assert len(got) == len(set(got)) and set(got) == plain.source_audit(data, least_docs, top)


def test_source_audit_of_nothing(spark):
    assert divergence.audit_sources(spark.createDataFrame([], "text string, lang string, source string")).count() == 0


def test_shares_are_exact_for_large_counts(spark):
    count, total = 8_123_456_789_012_345, 8_999_999_999_999_999
    from pyspark.sql import functions as F
    found = spark.range(1).select(divergence.share(F.lit(count), F.lit(total))).first()[0]
    assert found == 1 + 10 ** 9 * (count + 5) // total


def test_plan_is_best_fit():
    rng = random.Random(2)
    for _ in range(300):
        room = rng.choice([4, 10, 30, 100])
        counts = {n: rng.randint(1, rng.choice([2, 10, 200])) for n in rng.sample(range(1, room + 1), rng.randint(1, room))}
        slots = packing.plan_slots(counts, room)
        taken = defaultdict(list)
        for length, first, until, *_ in sorted(slots):
            taken[length] += range(first, until)
        assert taken == {n: list(range(c)) for n, c in counts.items()}
        sequences = {s[3] + k for s in slots for k in range(-(-(s[2] - s[1]) // s[4]))}
        assert len(sequences) == plain.best_fit([n for n, c in counts.items() for _ in range(c)], room)


@pytest.mark.parametrize("room", [16, 1024])
def test_packed_documents(docs, rows, room):
    tokenizer = Tokenizer.from_file(TOKENIZER)
    tokenizer.encode_special_tokens = True
    pieces = packing.pack_sequences(packing.token_pieces(docs, TOKENIZER, room), room).collect()
    assert len({tuple(r) for r in pieces}) == len(pieces)
    sequences, whole = defaultdict(list), defaultdict(list)
    for r in pieces:
        assert r.length * 4 == len(r.ids) <= 4 * room
        sequences[r.sequence_id].append((r.offset, r.length))
        whole[r.doc_id].append((r.piece, r.start, r.length, bytes(r.ids)))
    for found in sequences.values():
        ends = np.cumsum([0] + [n for _, n in sorted(found)])
        assert [o for o, _ in sorted(found)] == ends[:-1].tolist() and ends[-1] <= room
    assert len(sequences) == plain.best_fit([r.length for r in pieces], room)
    for doc_id, text in rows:
        if doc_id == 7:
            continue  # two documents share this id
        parts = sorted(whole[doc_id])
        assert [p[0] for p in parts] == list(range(len(parts))) and all(p[2] == room for p in parts[1:])
        assert [p[1] for p in parts] == np.cumsum([0] + [p[2] for p in parts[:-1]]).tolist()
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [packing.END_ID]
        assert b"".join(p[3] for p in parts) == np.array(ids, "<u4").tobytes()


def test_packing_nothing(docs):
    assert packing.pack_sequences(packing.token_pieces(docs.limit(0), TOKENIZER)).count() == 0


def test_words_are_split_as_the_tokenizer_does():
    tokenizer = Tokenizer.from_file(TOKENIZER)
    signs = [chr(c) for c in [*range(1, 0x3000), *range(0x3000, 0x110000, 97)] if not 0xD800 <= c < 0xE000]
    texts = [f"a{c}b 1{c}{c}2 {c} {c}{c}c'll" for c in signs] + ["<|endoftext|> it's  O'Ve \n\n x"]
    gap = " \n" * 50_000
    texts += [gap, gap + "a", f"x{gap} y{gap}\nz{gap}", f"{gap}\u00a01", "ab" * 100_000]
    tokenizer.encode_special_tokens = True
    encoder = packing.TextEncoder(open(TOKENIZER, encoding="utf-8").read())
    expected = [np.array(e.ids, "<u4").tobytes() for e in tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert [encoder.encode(t) for t in texts] == expected
    assert len(encoder.encode(" " * 3_000_000 + "a")) > 4
