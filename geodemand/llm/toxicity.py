"""Toxicity of texts, from two Kneser-Ney word models: one of toxic texts, one of ordinary ones.

A model gives a word the more weight, the more different words it follows in
the texts of its class. One context is discounted from every word, and what
that frees is shared out by how many documents of the whole corpus hold a word.
So both models treat a word alike that neither has met often, however rare it is.

Toxic texts consist mostly of ordinary words. A word of one is therefore taken
to come from the toxic model only with a small chance, from the ordinary one
otherwise; the mean log-likelihood ratio of a text's words is its evidence.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from geodemand.llm.lineage import stored
from geodemand.llm.words import ALPHANUMERIC, CHUNK_BYTES, Words, chunks, mix, with_columns

#: Contexts taken off every word of a class.
DISCOUNT = 1


@dataclass(frozen=True)
class Training:
    """Parameters of a fit.

    ``sample`` bounds the labelled texts of each class: those with the smallest
    hash of their id. A quarter of them sets the scale of the scores, the rest
    the class models. ``toxic_share`` is the chance that a word of a toxic text
    comes from the toxic model. The shared counts always cover all documents.
    """

    sample: int = 10_000
    toxic_share: float = 0.01


@dataclass(frozen=True)
class Model:
    """Evidence of each known word (by sorted hash) and of all others, and the scale of scores."""

    words: np.ndarray
    evidence: np.ndarray
    other: float
    slope: float = 1.0
    intercept: float = 0.0


def pieces(text: bytes | None, most: int = CHUNK_BYTES) -> Iterator[bytes]:
    """``text`` in parts of about ``most`` bytes, cut where a word ends."""
    text, start = text or b"", 0
    while start < len(text):
        end = start + most
        while end < len(text) and ALPHANUMERIC[text[end]]:
            end += 1
        yield text[start:end]
        start = end


def expressions(texts: list[bytes | None]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For some texts at a time: text number, word and the word before it, each triple once."""
    long = [i for i, text in enumerate(texts) if len(text or b"") > CHUNK_BYTES]
    for i in long:
        for part in pieces(texts[i]):
            row, words, before = distinct_pairs([part])
            yield row + i, words, before
    yield distinct_pairs([None if i in long else text for i, text in enumerate(texts)])


def distinct_pairs(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    found = Words(texts, ALPHANUMERIC, lower=True)
    before = np.zeros(len(found), np.uint64)
    before[1:] = found.hashes[:-1]
    before[found.first[:-1][found.counts() > 0]] = 0
    row = found.text_of_word()
    pair = mix(found.hashes + mix(before + row.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)))
    once = np.unique(pair, return_index=True)[1]
    return row[once], found.hashes[once], before[once]


def signed(hashes: np.ndarray) -> pa.Array:
    return pa.array(hashes.view(np.int64))


def document_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """``word`` (a hash) and ``documents``, the number of texts with it, over all of ``docs``.

    A text of more than a megabyte counts once for each megabyte with the word.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "text"):
                for row, words, _ in expressions(part.column("text").to_pylist()):
                    _, first = np.unique(mix(words + mix(row.astype(np.uint64))), return_index=True)
                    found, n = np.unique(words[first], return_counts=True)
                    yield pa.record_batch([signed(found), pa.array(n)], names=["word", "documents"])

    found = docs.select(F.col(text).cast("binary").alias("text")).mapInArrow(run, "word long, documents long")
    return found.groupBy("word").agg(F.sum("documents").alias("documents"))


def class_counts(sample: DataFrame) -> DataFrame:
    """``label``, ``word`` and ``contexts``, the different words that it follows in the texts of that label.

    ``part_contexts`` counts only the texts that are not ``kept_back``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "text"):
                labels, back = (part.column(c).to_numpy(zero_copy_only=False) for c in ("label", "kept_back"))
                for row, words, before in expressions(part.column("text").to_pylist()):
                    columns = [pa.array(labels[row]), signed(words), signed(before), pa.array((~back[row]).astype(np.int32))]
                    yield pa.record_batch(columns, names=["label", "word", "before", "in_part"])

    found = sample.select("label", "kept_back", "text").mapInArrow(run, "label int, word long, before long, in_part int")
    pairs = found.groupBy("label", "word", "before").agg(F.max("in_part").alias("in_part"))
    return pairs.groupBy("label", "word").agg(F.count(F.lit(1)).alias("contexts"), F.sum("in_part").alias("part_contexts"))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, id: str, text: str, most: int) -> DataFrame:
    known = (
        labels.where(F.col(label).isin(0, 1) & F.col(id).isNotNull())
        .groupBy(F.col(id).alias("id"))
        .agg(F.max(label).cast("int").alias("label"))
    )
    of = lambda value: known.where(F.col("label") == value).orderBy(F.xxhash64("id"), "id").limit(most)
    texts = docs.select(F.col(id).alias("id"), F.col(text).cast("binary").alias("text"))
    kept_back = F.pmod(F.xxhash64("id", F.lit("scale")), F.lit(4)) == 0
    return stored(texts.join(F.broadcast(of(0).union(of(1))), "id").withColumn("kept_back", kept_back))


def fit_scale(evidence: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and intercept of a logistic curve from evidence to the chance of label 1.

    The targets stay a little inside 0 and 1, so cleanly split classes give a
    finite slope.
    """
    n1, n0 = labels.sum(), (1 - labels).sum()
    target = np.where(labels == 1, (n1 + 1) / (n1 + 2), 1 / (n0 + 2))
    centre, spread = evidence.mean(), evidence.std() or 1.0
    x = np.stack([(evidence - centre) / spread, np.ones(len(evidence))], 1)
    w = np.zeros(2)
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        curve = (x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        step = np.linalg.solve(curve, x.T @ (p - target) + 1e-3 * w)
        w -= step / max(1.0, np.abs(step).max())
        if np.abs(step).max() < 1e-9:
            break
    return float(w[0] / spread), float(w[1] - w[0] * centre / spread)


def compare_classes(counts: DataFrame, contexts: str, shared: DataFrame, toxic_share: float) -> Model | None:
    """Evidence of each word by the counts in column ``contexts``; None without words of both classes."""
    totals = counts.groupBy("label").agg(
        F.sum(contexts).alias("all"), F.sum(F.least(contexts, F.lit(DISCOUNT))).alias("freed")
    )
    sizes = {r["label"]: r for r in totals.collect() if r["all"]}
    if len(sizes) < 2:
        return None
    everywhere = shared.agg(F.sum("documents")).first()[0]
    own = lambda value: F.coalesce(F.max(F.when(F.col("label") == value, F.col(contexts))), F.lit(0))
    chance = lambda value: (
        F.greatest(own(value) - DISCOUNT, F.lit(0)) + F.lit(sizes[value]["freed"] / everywhere) * F.first("documents")
    ) / sizes[value]["all"]
    # Words with no more contexts than the discount tell nothing: both models give them their shared part.
    seen = counts.where(F.col(contexts) > DISCOUNT).join(shared, "word")
    known = seen.groupBy("word").agg((chance(1) / chance(0)).alias("ratio")).toPandas()
    log_ratio = lambda r: np.log(1 - toxic_share + toxic_share * r)
    words = known["word"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(words)
    other = log_ratio(sizes[1]["freed"] / sizes[1]["all"] * sizes[0]["all"] / sizes[0]["freed"])
    return Model(words[order], log_ratio(known["ratio"].to_numpy(float))[order].astype(np.float32), float(other))


def train(docs: DataFrame, labels: DataFrame, label: str = "toxic", id: str = "doc_id", text: str = "text", training: Training = Training()) -> Model:
    """Fit ``label`` (0 or 1) of the rows of ``labels`` on the texts of ``docs``.

    Other labels and null ids are left out; a null text counts as an empty one.
    A model of three quarters of the sample scores the last quarter, which sets
    the scale; the model returned holds the words of the whole sample. If
    either label has no words, all texts score the share of label 1 among the
    labelled ones, or 0 without any.
    """
    sample = labelled_sample(docs, labels, label, id, text, training.sample)
    counts, shared = stored(class_counts(sample)), stored(document_counts(docs, text))
    model = compare_classes(counts, "contexts", shared, training.toxic_share)
    if model is None:
        share = min(max(sample.agg(F.avg("label")).first()[0] or 0.0, 1e-12), 1 - 1e-12)
        return Model(np.zeros(0, np.uint64), np.zeros(0, np.float32), 0.0, 0.0, float(np.log(share / (1 - share))))
    part = compare_classes(counts, "part_contexts", shared, training.toxic_share)
    test = with_evidence(sample.where("kept_back"), part or model).select("evidence", "label").toPandas()
    if test["label"].nunique() < 2:  # too few texts to keep any back
        test = with_evidence(sample, model).select("evidence", "label").toPandas()
    slope, intercept = fit_scale(test["evidence"].to_numpy(float), test["label"].to_numpy(float))
    return replace(model, slope=slope, intercept=intercept)


def with_evidence(docs: DataFrame, model: Model, text: str = "text", keep_text: bool = False) -> DataFrame:
    """``docs`` with ``evidence``, the mean log-likelihood ratio of a text's words, and ``score``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def of(texts: list[bytes | None]) -> dict[str, object]:
        m = shared.value
        total, n = np.zeros(len(texts)), np.zeros(len(texts))
        for row, words, _ in expressions(texts):
            value = np.full(len(words), m.other)
            if len(m.words):
                at = np.minimum(np.searchsorted(m.words, words), len(m.words) - 1)
                value = np.where(m.words[at] == words, m.evidence[at], m.other)
            total += np.bincount(row, value, len(texts))
            n += np.bincount(row, minlength=len(texts))
        mean = np.where(n > 0, total / np.maximum(n, 1), m.other)
        return {"evidence": mean, "score": 1 / (1 + np.exp(-np.clip(m.slope * mean + m.intercept, -30, 30)))}

    return with_columns(docs, text, "evidence double, score double", of, keep_text)


def score(docs: DataFrame, model: Model, text: str = "text", keep_text: bool = True) -> DataFrame:
    """``docs`` with ``score``, the chance from 0 to 1 that a text is toxic, and its ``evidence``.

    A word pair that comes again in a text counts once; in a text of more than
    a megabyte, once a megabyte. A null or empty text counts as one unknown word.
    Columns of ``docs`` named like the new ones are replaced.
    """
    return with_evidence(docs, model, text, keep_text)
