"""A quality classifier: logistic regression on hashed word n-grams.

Training runs follow-the-regularised-leader updates over a bounded sample of
labelled texts in one task and gives a vector of weights of fixed size. Scoring
broadcasts it and is a sparse dot product for each text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from geodemand.llm.words import SPACED, Words, mix, totals, with_columns

_PUNCTUATION = np.zeros(256, bool)
_PUNCTUATION[[b for b in range(33, 127) if not chr(b).isalnum()]] = True


@dataclass(frozen=True)
class Training:
    """Parameters of a fit.

    ``sample`` bounds the labelled texts it reads: those with the smallest
    hash of their id, the same ones in every run. ``buckets`` is the number of
    weights; ``updates`` the texts learnt from in all, so a small sample is
    passed over more often. ``alpha``, ``beta``, ``l1``
    and ``l2`` are the learning rate and the penalties of the updates.
    """

    sample: int = 12_000
    buckets: int = 1 << 18
    updates: int = 36_000
    alpha: float = 0.3
    beta: float = 1.0
    l1: float = 0.01
    l2: float = 0.1


def features(texts: list[bytes | None], buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all word n-grams of the texts (n is 1 and 2), and where each text's begin.

    Words count without case; the last one forms a pair with the end of its text.
    Their forms count too, alone and in pairs: all capitals, trailing or inner
    signs, a repeat of the word before. So a sign of poor text counts alike in
    any language.
    """
    words = Words(texts, SPACED, lower=True)
    data, bounds = words.data, np.stack([words.starts, words.ends], 1).ravel()
    in_word = lambda flags: totals(flags, bounds)[::2] if len(bounds) else np.zeros(0, np.int64)
    signs = in_word(_PUNCTUATION[data])
    capitals = in_word((data >= ord("A")) & (data <= ord("Z")))
    small = in_word((data >= ord("a")) & (data <= ord("z")))
    first = np.zeros(len(words) + 1, bool)
    first[words.first] = True
    repeat = np.zeros(len(words), bool)
    repeat[1:] = (words.hashes[1:] == words.hashes[:-1]) & ~first[1:-1]
    form = np.minimum(signs, 3) + 4 * ((capitals > 1) & (small == 0)) + 8 * repeat
    forms = mix(form.astype(np.uint64) + np.uint64(1))
    after = np.zeros(len(words), np.uint64)
    after[:-1] = np.where(first[1:-1], 0, forms[1:])
    pairs = mix(forms * np.uint64(3) + after)
    phrases = mix(words.hashes)
    begins, hashes = words.windows(2)
    phrases[begins] = hashes
    grams = np.stack([words.hashes, phrases, forms, pairs], 1).ravel()
    return (grams % np.uint64(buckets)).astype(np.int64), words.first * 4


def fit_weights(texts: list[bytes | None], labels: np.ndarray, t: Training) -> np.ndarray:
    """Weights after ``t.updates`` updates or a little more; the last one is the intercept."""
    rows = []
    for some in range(0, len(texts), 64):  # a few texts at a time, for memory
        grams, at = features(texts[some : some + 64], t.buckets)
        for a, b in zip(at[:-1], at[1:], strict=True):
            which, counts = np.unique(grams[a:b], return_counts=True)
            values = np.append(np.sqrt(counts / max(1, b - a)), 1.0)
            rows.append((np.append(which, t.buckets).astype(np.int32), values.astype(np.float32)))
    z, n = np.zeros(t.buckets + 1), np.zeros(t.buckets + 1)

    def weights(i: np.ndarray | slice) -> np.ndarray:
        shrunk = np.sign(z[i]) * np.maximum(np.abs(z[i]) - t.l1, 0)
        return -shrunk / ((t.beta + np.sqrt(n[i])) / t.alpha + t.l2)

    order = np.random.default_rng(0)
    for _ in range(-(-t.updates // len(rows)) if rows else 0):
        for r in order.permutation(len(rows)):
            i, x = rows[r]
            w = weights(i)
            error = 1 / (1 + np.exp(-np.clip(w @ x, -30, 30))) - labels[r]
            g = error * x
            z[i] += g - (np.sqrt(n[i] + g * g) - np.sqrt(n[i])) / t.alpha * w
            n[i] += g * g
    return weights(slice(None))


def train(docs: DataFrame, labels: DataFrame, label: str, id: str = "doc_id", text: str = "text", training: Training = Training()) -> np.ndarray:
    """Fit ``label`` (0 or 1) of the rows of ``labels`` on the texts of ``docs``.

    Null labels are left out; a null text is learnt as an empty one. Without a
    labelled text the weights are all zero, which scores every text 0.5.
    """
    chosen = (
        labels.where(F.col(label).isNotNull() & F.col(id).isNotNull())
        .groupBy(F.col(id).alias("id"))
        .agg(F.max(label).cast("double").alias("label"))
        .orderBy(F.xxhash64("id"), "id")
        .limit(training.sample)
    )
    sample = docs.select(F.col(id).alias("id"), F.col(text).cast("binary").alias("text")).join(F.broadcast(chosen), "id")

    def fit(groups: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat([g for g in groups if len(g)] or [pd.DataFrame({"id": [], "text": [], "label": []})])
        rows = rows.sort_values(["id", "text"], na_position="first").head(2 * training.sample)
        found = fit_weights(rows["text"].tolist(), rows["label"].to_numpy(float), training)
        yield pd.DataFrame({"weights": [found.astype(np.float32).tobytes()]})

    fitted = sample.repartition(1).mapInPandas(fit, "weights binary").collect()
    return np.frombuffer(fitted[0]["weights"], np.float32) if fitted else np.zeros(training.buckets + 1, np.float32)


def score(docs: DataFrame, weights: np.ndarray, text: str = "text", keep_text: bool = True) -> DataFrame:
    """``docs`` with ``score``, the chance from 0 to 1 that a text has label 1.

    A null or empty text gets the score of the intercept alone.
    """
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def of(texts: list[bytes | None]) -> dict[str, object]:
        w = shared.value
        buckets = len(w) - 1
        grams, at = features(texts, buckets)
        n = np.diff(at)
        key = np.repeat(np.arange(len(texts)), n) * buckets + grams
        which, counts = np.unique(key, return_counts=True)
        row = which // buckets
        value = np.sqrt(counts / np.maximum(n[row], 1)) * w[which % buckets]
        total = np.bincount(row, value, len(texts)) + w[buckets]
        return {"score": 1 / (1 + np.exp(-np.clip(total, -30, 30)))}

    return with_columns(docs, text, "score double", of, keep_text)
