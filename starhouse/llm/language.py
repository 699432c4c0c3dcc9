"""Language identification with a sparse linear model of character n-grams.

Texts become TF-IDF vectors of hashed character n-grams. A multinomial logistic
regression is fitted by follow-the-regularised-leader, whose L1 penalty leaves
most weights at zero and whose L2 penalty keeps the others small. The scores are
then calibrated with one temperature, fitted on labelled texts that the training
left out. Document frequencies come from the whole corpus; the weights come from
a sample whose size is a parameter.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .cluster import prepare

BITS = 15
SIZES = (1, 2, 3)
UNKNOWN = "und"


def ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """(features, counts) of a text's hashed character n-grams, case ignored.

    Long texts are counted piece by piece, so memory doesn't grow with them."""
    total = np.zeros(1 << BITS, np.int64)
    for start in range(0, len(text), 1 << 18):
        piece = text[start:start + (1 << 18) + SIZES[-1] - 1].lower()
        codes = np.frombuffer(piece.encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
        gram = np.zeros(len(codes), np.uint64)
        for n in SIZES:
            gram = gram[:len(codes) - n + 1] * np.uint64(0x110000) + codes[n - 1:] + np.uint64(1)
            if not len(gram):
                break
            slots = (gram * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - BITS)
            total += np.bincount(slots.view(np.int64), minlength=1 << BITS)
    features = np.flatnonzero(total)
    return features, total[features]


def has_letter(text: str | None) -> bool:
    return bool(text) and any(c.isalpha() for c in text)


def document_frequencies(texts: DataFrame) -> tuple[int, np.ndarray]:
    """The number of texts, and in how many each feature occurs, over all rows."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, n = np.zeros(1 << BITS, np.int64), 0
        for batch in batches:
            for text in batch.column(0):
                seen[ngram_counts(text.as_py() or "")[0]] += 1
                n += 1
        some = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(some, -1)), pa.array(np.append(seen[some], n))], ["f", "n"])

    rows = texts.mapInArrow(count, "f long, n long").groupBy("f").agg(F.sum("n").alias("n")).collect()
    out, n = np.zeros(1 << BITS), 0
    for f, k in rows:
        if f < 0:
            n = k
        else:
            out[f] = k
    return n, out


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray      # feature x language
    idf: np.ndarray
    temperature: float = 1.0

    def vector(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        features, counts = ngram_counts(text)
        values = np.sqrt(counts) * self.idf[features]
        return features, values / max(float(np.sqrt(values @ values)), 1e-12)

    def logits(self, text: str) -> np.ndarray:
        features, values = self.vector(text)
        return values @ self.weights[features]

    def predict(self, text: str | None) -> tuple[str, float]:
        """The most likely language and its probability; ``und`` and 0 for a text
        without letters."""
        if not has_letter(text) or not self.languages:
            return UNKNOWN, 0.0
        p = _softmax(self.logits(text) / self.temperature)
        k = int(np.argmax(p))
        return self.languages[k], float(p[k])


def _softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def fit(texts: list[str], languages: list[str], idf: np.ndarray, l1: float = 0.02, l2: float = 0.1, alpha: float = 2.0,
        beta: float = 1.0, epochs: int = 3, calibration: float = 0.2, seed: int = 0) -> LanguageModel:
    """Train on labelled texts; a share ``calibration`` of them sets the temperature.

    The per-coordinate step is alpha / (beta + the root of the summed squared
    gradients); ``l1`` and ``l2`` are the elastic-net penalties."""
    names = sorted(set(languages))
    model = LanguageModel(names, np.zeros((len(idf), len(names))), idf)
    order = np.random.default_rng(seed).permutation(len(texts))
    held = order[:int(len(order) * calibration)]
    rows = [(*model.vector(texts[i]), names.index(languages[i])) for i in order[len(held):]]
    z, n = np.zeros_like(model.weights), np.zeros_like(model.weights)

    def leader(f: np.ndarray) -> np.ndarray:
        return np.where(np.abs(z[f]) <= l1, 0.0, (np.sign(z[f]) * l1 - z[f]) / ((beta + np.sqrt(n[f])) / alpha + l2))

    for _ in range(epochs):
        for features, values, label in rows:
            w = leader(features)
            error = _softmax(values @ w)
            error[label] -= 1
            gradient = values[:, None] * error
            squares = n[features] + gradient ** 2
            z[features] += gradient - (np.sqrt(squares) - np.sqrt(n[features])) / alpha * w
            n[features] = squares
    model.weights = leader(np.arange(len(idf)))
    if len(held):
        logits = np.array([model.logits(texts[i]) for i in held])
        labels = np.array([names.index(languages[i]) for i in held])
        loss = [-np.log(_softmax(logits / t)[np.arange(len(held)), labels] + 1e-9).mean() for t in _TEMPERATURES]
        model.temperature = float(_TEMPERATURES[int(np.argmin(loss))])
    return model


_TEMPERATURES = np.geomspace(0.05, 5, 60)


def train(labelled: DataFrame, per_language: int = 1000, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Fit on about ``per_language`` different texts of each language, chosen by a hash of
    the text. Document frequencies cover all of ``labelled``, and nothing else is learned from.
    Rows without a text or a language are left out. Without any other rows the model knows no
    language."""
    prepare(labelled.sparkSession)
    known = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where("text is not null and lang is not null")
    n, seen = document_frequencies(known.select("text"))
    idf = np.log((n + 1) / (seen + 1)) + 0.1
    # Copies of a text count once, so they neither crowd out others nor fill the driver.
    texts = {r[0]: r[1] for r in known.groupBy("lang").agg(F.approx_count_distinct(F.xxhash64("text"))).collect()}
    if not texts:
        return LanguageModel([], np.zeros((len(idf), 0)), idf)
    grain = 1 << 30
    share = F.create_map(*[F.lit(x) for k, v in texts.items() for x in (k, min(grain, grain * per_language // max(1, v)))])
    sample = sorted(known.where(F.pmod(F.xxhash64(F.lit("sample"), "text"), F.lit(grain)) < share[F.col("lang")]).distinct().collect())
    return fit([r.text for r in sample], [r.lang for r in sample], idf)


def predict_language(docs: DataFrame, model: LanguageModel, text_col: str = "text", lang_name: str = "lang_pred",
                     score_name: str = "score") -> DataFrame:
    """``docs`` with the predicted language and its calibrated probability.

    Null texts and texts without a letter are ``und`` with score 0. Columns of
    ``docs`` with the two new names are replaced."""
    prepare(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("language string, score double")
    def predicted(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared.value.predict(t) for t in texts], columns=["language", "score"])

    others = [F.col(f"`{c}`") for c in docs.columns if c not in (lang_name, score_name)]
    found = predicted(F.col(text_col)).alias("__found")
    return docs.select(*others, found).select(
        *others, F.col("__found.language").alias(lang_name), F.col("__found.score").alias(score_name))
