"""Toxicity scores from the nearest labelled examples.

A document and the labelled examples are TF-IDF vectors over all words of the
examples. Each word also weighs by how differently toxic and other examples use
it, as neighbours would otherwise share a topic and not a tone. The cosine of a
document with every example is computed: words that many examples hold are
multiplied as a matrix, for many documents at once, and the others are looked up
in an inverted index. The nearest examples vote by similarity, and each vote counts
for as many labelled texts as its example stands for, so the score is the share of
toxic texts to be expected among texts like this one. The neighbours themselves are
the evidence.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .cluster import prepare
from .words import ALPHANUMERIC, split_words, text_chunks

TEXTS = 64              # multiplied at once
FREQUENT_SHARE = 0.05   # of the examples: words that more of them hold are multiplied as a matrix


def word_counts(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(word hashes in order, counts) of each text."""
    for _, offsets, data in text_chunks(column):
        words = split_words(offsets, data, ALPHANUMERIC)
        for a, b in zip(words.first[:-1], words.first[1:]):
            yield np.unique(words.hash[a:b], return_counts=True)


@dataclass
class ExampleIndex:
    """Labelled examples by the words they hold.

    ``words`` are the vocabulary in order, with their weights; example e has the id
    ``ids[e]``, the label ``toxic[e]`` and stands for ``stands_for[e]`` labelled texts."""
    words: np.ndarray
    word_weights: np.ndarray
    ids: np.ndarray
    toxic: np.ndarray
    stands_for: np.ndarray
    base: float                       # toxic share among all labelled texts
    k: int = 15
    frequent: np.ndarray | None = None  # weights of the frequent words: a row per word, a column per example
    row: np.ndarray | None = None       # of each word in ``frequent``, or -1
    start: np.ndarray | None = None     # of each other word's examples and weights in the next two
    example: np.ndarray | None = None
    weight: np.ndarray | None = None

    def vector(self, words: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(vocabulary places, weights) of a text: a unit vector, or empty."""
        if not len(self.words) or not len(words):
            return np.zeros(0, np.int64), np.zeros(0)
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        known = self.words[at] == words
        at, weights = at[known], (1 + np.log(counts[known])) * self.word_weights[at[known]]
        return at, weights / np.sqrt(weights @ weights) if len(at) else weights

    def fill(self, vectors: list[tuple[np.ndarray, np.ndarray]]) -> None:
        """Store the vectors of the examples."""
        example = np.repeat(np.arange(len(vectors)), [len(v[0]) for v in vectors])
        word = np.concatenate([v[0] for v in vectors]) if vectors else np.zeros(0, np.int64)
        weight = np.concatenate([v[1] for v in vectors]) if vectors else np.zeros(0)
        often = np.flatnonzero(np.bincount(word, minlength=len(self.words)) > FREQUENT_SHARE * len(vectors))
        self.row = np.full(len(self.words), -1)
        self.row[often] = np.arange(len(often))
        self.frequent = np.zeros((len(often), len(vectors)))
        dense = self.row[word] >= 0
        self.frequent[self.row[word[dense]], example[dense]] = weight[dense]
        example, word, weight = example[~dense], word[~dense], weight[~dense]
        order = np.argsort(word, kind="stable")
        self.start = np.searchsorted(word[order], np.arange(len(self.words) + 1))
        self.example, self.weight = example[order], weight[order]

    def frequent_part(self, vectors: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        """What frequent words add to the cosine of each text (row) with each example."""
        dense = np.zeros((len(vectors), len(self.frequent)))
        for own, (at, weights) in zip(dense, vectors):
            row = self.row[at]
            own[row[row >= 0]] = weights[row >= 0]
        return dense @ self.frequent

    def nearest(self, at: np.ndarray, weights: np.ndarray,
                frequent: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` most similar examples and their cosines, most similar first;
        ties go to the earlier example. Fewer if fewer share a word. ``frequent`` is
        the text's row of ``frequent_part``, if known."""
        if not len(at):
            return np.zeros(0, np.int64), np.zeros(0)
        cosines = self.frequent_part([(at, weights)])[0] if frequent is None else frequent
        first, size = self.start[at], self.start[at + 1] - self.start[at]
        place = np.arange(size.sum()) + np.repeat(first - np.cumsum(size) + size, size)
        cosines = cosines + np.bincount(self.example[place], self.weight[place] * np.repeat(weights, size), len(cosines))
        least = np.partition(cosines, -self.k)[-self.k] - 1e-12 if len(cosines) > self.k else 0
        found = np.flatnonzero((cosines >= least) & (cosines > 0))
        found = found[np.lexsort((found, -np.round(cosines[found], 12)))[:self.k]]
        return found, cosines[found]

    def scores(self, texts: Iterator[tuple[np.ndarray, np.ndarray]]) -> Iterator[tuple[float, np.ndarray]]:
        """(toxic share among the neighbours, their places) of each text, given as (words, counts)."""
        doubt = 0.1  # of a vote for what labelled texts are on the whole
        while vectors := [self.vector(*text) for text in islice(texts, TEXTS)]:
            for vector, frequent in zip(vectors, self.frequent_part(vectors)):
                found, cosines = self.nearest(*vector, frequent)
                votes = cosines ** 2 * self.stands_for[found]
                yield float((votes @ self.toxic[found] + doubt * self.base) / (votes.sum() + doubt)), found


def contrast(holders: np.ndarray, toxic_holders: np.ndarray, n: int, n_toxic: int) -> np.ndarray:
    """How differently toxic and other examples use each word: the size of the log odds
    ratio, above 0 for every word. ``holders`` of ``n`` examples hold the word; a few
    more on each side keep chance from deciding the weight of rare words."""
    more = 5
    a, b = toxic_holders + more, holders - toxic_holders + more
    return 0.1 + np.abs(np.log(a * (n - n_toxic + 2 * more - b) / (b * (n_toxic + 2 * more - a))))


def word_frequencies(texts: DataFrame, words: np.ndarray) -> tuple[int, np.ndarray]:
    """The number of texts, and how many hold each of ``words``, over all rows."""
    shared = texts.sparkSession.sparkContext.broadcast(words)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = shared.value
        seen = np.zeros(len(words) + 1, np.int64)
        for batch in batches:
            seen[-1] += len(batch)
            for own, _ in word_counts(batch.column(0)) if len(words) else ():
                at = np.minimum(np.searchsorted(words, own), len(words) - 1)
                seen[at[words[at] == own]] += 1
        at = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(seen[at])], ["at", "n"])

    found = texts.mapInArrow(count, "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(len(words) + 1, np.int64)
    out[found["at"].to_numpy()] = found["n"].to_numpy()
    return int(out[-1]), out[:-1]


def build_index(examples: list[tuple[int, int, np.ndarray, np.ndarray]], sizes: dict[int, int], frequencies,
                k: int = 15) -> ExampleIndex:
    """Index (id, label, words, counts) examples, drawn from ``sizes[label]`` labelled
    texts. ``frequencies(words)`` gives the number of texts and those with each word."""
    toxic = np.array([e[1] for e in examples], float)
    drawn = {label: max(1, int((toxic == label).sum())) for label in (0, 1)}
    stands_for = np.array([sizes.get(int(t), 0) / drawn[int(t)] for t in toxic])
    held = np.concatenate([e[2] for e in examples]) if examples else np.zeros(0, np.uint64)
    words, at = np.unique(held, return_inverse=True)
    holders = np.bincount(at, minlength=len(words))
    toxic_holders = np.bincount(at, np.repeat(toxic, [len(e[2]) for e in examples]), len(words))
    n, seen = frequencies(words)
    weights = (np.log((n + 1) / (seen + 1)) + 0.1) * contrast(holders, toxic_holders, len(examples), toxic.sum())
    base = sizes.get(1, 0) / max(1, sum(sizes.values()))
    index = ExampleIndex(words, weights, np.array([e[0] for e in examples], np.int64), toxic, stands_for, base, k)
    index.fill([index.vector(*e[2:]) for e in examples])
    return index


def train(docs: DataFrame, labels: DataFrame, per_label: int = 4000, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "toxic") -> ExampleIndex:
    """Index about ``per_label`` examples of each label, chosen by a hash of the id.

    ``labels`` has the ids and labels that may be learned from; word frequencies
    cover all of ``docs``. Null labels, ids and texts teach nothing."""
    prepare(docs.sparkSession)
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")) \
        .where("id is not null and label in (0, 1)").distinct()
    sizes = {r[0]: r[1] for r in known.groupBy("label").count().collect()}
    grain = 1 << 30
    share = F.when(F.col("label") == 1, grain * per_label // max(1, sizes.get(1, 0))) \
        .otherwise(grain * per_label // max(1, sizes.get(0, 0)))
    chosen = known.where(F.pmod(F.xxhash64(F.lit("example"), "id"), F.lit(grain)) < share)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = list(word_counts(batch.column(2)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([w.tobytes() for w, _ in own], pa.binary()),
                 pa.array([c.astype(np.int32).tobytes() for _, c in own], pa.binary())], ["id", "label", "words", "counts"])

    # The sample is about 2 * per_label ids, whatever the corpus.
    rows = (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("text is not null")
            .join(F.broadcast(chosen), "id").select("id", "label", "text")
            .mapInArrow(features, "id long, label int, words binary, counts binary").collect())
    examples = sorted(((r[0], r[1], np.frombuffer(r[2], np.uint64), np.frombuffer(r[3], np.int32)) for r in rows),
                      key=lambda e: e[:2])
    return build_index(examples, sizes, lambda words: word_frequencies(docs.select(text_col), words))


def score_toxicity(docs: DataFrame, index: ExampleIndex, threshold: float = 0.3, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """(doc_id, score, predicted, evidence) of every document.

    ``evidence`` lists the ids of the nearest examples. Null and empty texts, like
    all without a word of the examples, get the toxic share of all labelled texts and
    no evidence. Repeated rows are scored one by one, an empty table gives an empty one,
    and other columns are ignored. Whole texts count, however long."""
    prepare(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(index)

    @F.pandas_udf("score double, evidence array<long>")
    def scored(texts: pd.Series) -> pd.DataFrame:
        index = shared.value
        out = list(index.scores(word_counts(pa.array(texts, pa.string()))))
        return pd.DataFrame({"score": [s for s, _ in out], "evidence": [index.ids[e] for _, e in out]})

    return (docs.select(F.col(id_col).alias("doc_id"), scored(text_col).alias("found"))
            .select("doc_id", "found.score", (F.col("found.score") >= threshold).cast("int").alias("predicted"),
                    "found.evidence"))
