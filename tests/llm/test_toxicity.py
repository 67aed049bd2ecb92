"""Toxicity scores on texts made up for these tests; the insults in them are invented words."""

from __future__ import annotations

import random

import numpy as np
import pytest

from geodemand.llm import toxicity, words

INSULTS = ["zorgface", "blumphead", "krundle"]


def made_up(n, toxic, draw):
    plain = [f"w{i}" for i in range(300)]
    text = [draw.choice(plain) for _ in range(n)]
    for i in range(0, n, 15) if toxic else ():
        text[i] = draw.choice(INSULTS)
    return " ".join(text)


@pytest.fixture(scope="module")
def scored(spark):
    draw = random.Random(2)
    rows = [(i, made_up(draw.randint(20, 200), i % 5 == 0, draw), i % 5 == 0) for i in range(600)]
    docs = spark.createDataFrame([(i, t, "old") for i, t, _ in rows], "doc_id long, text string, score string").repartition(4)
    labels = spark.createDataFrame([(i, int(t)) for i, _, t in rows if i < 400] + [(1, None), (None, 1)], "doc_id long, toxic int")
    model = toxicity.train(docs, labels)
    return model, {i: t for i, _, t in rows}, toxicity.score(docs, model).collect()


def test_unseen_texts_are_told_apart(scored):
    _, toxic, rows = scored
    unseen = [r for r in rows if r.doc_id >= 400]
    assert len(rows) == 600 and all(0 <= r.score <= 1 for r in rows)
    assert sum((r.score >= 0.3) == toxic[r.doc_id] for r in unseen) >= 0.97 * len(unseen)


def test_odd_texts_get_a_score(spark, scored):
    model = scored[0]
    long = "w1 w2 w3 " * 200_000 + "zorgface"
    rows = spark.createDataFrame([(1, None), (2, ""), (3, " \n"), (4, long), (5, "x" * 3_000_000)], "doc_id long, text string")
    found = {r.doc_id: r.score for r in toxicity.score(rows, model, keep_text=False).collect()}
    assert found[1] == found[2] == found[3] and all(0 <= s <= 1 for s in found.values())


def test_document_counts_equal_plain_version(spark):
    texts = ["A b a", "b c", None, "", "b " * 700_000]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    found = {r.word: r.documents for r in toxicity.document_counts(docs).collect()}
    hashed = words.Words([b"a", b"b", b"c"]).hashes.view(np.int64).tolist()
    assert found[hashed[0]] == 1 and found[hashed[2]] == 1 and len(found) == 3
    assert found[hashed[1]] == 2 + len(list(toxicity.pieces(texts[4].encode())))


@pytest.mark.parametrize("labels, expected", [([], 0.0), ([(0, 0), (1, 0)], 0.0), ([(0, 1), (1, 1)], 1.0)])
def test_one_class_alone_scores_its_share(spark, labels, expected):
    docs = spark.createDataFrame([(0, "a b"), (1, "c d"), (2, None)], "doc_id long, text string")
    model = toxicity.train(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
    assert [round(r.score, 6) for r in toxicity.score(docs, model).collect()] == [expected] * 3


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert toxicity.score(docs, toxicity.train(docs, spark.createDataFrame([], "doc_id long, toxic int"))).count() == 0
