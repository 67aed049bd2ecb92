"""Spelling variants against a plain version, on words made up for these tests."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

from geodemand.llm.spelling import group_variants, words_of


def plain_variants(words, length, count, ratio):
    n = {w: c for w, c in Counter(words).items() if w is not None and len(w) >= length and c >= count}
    near, groups = defaultdict(set), defaultdict(set)
    for word in n:
        for i in range(len(word)):
            groups[word[:i], word[i + 1 :]].add(word)
            shorter = word[:i] + word[i + 1 :]
            if shorter in n:
                near[word].add(shorter)
                near[shorter].add(word)
    for group in groups.values():
        for word in group:
            near[word] |= group - {word}
    best = {w: min(near[w], key=lambda v: (-n[v], v), default=None) for w in n}
    form = {w: b if b and n[b] >= ratio * n[w] else None for w, b in best.items()}

    def root(word):
        while form[word]:
            word = form[word]
        return word

    return {(w, form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n}


def test_variants_equal_plain_version(spark, many_parts):
    draw = random.Random(1)
    words = []
    for _ in range(400):
        word = "".join(draw.choice("abé") for _ in range(draw.randint(2, 7)))
        words += [word] * draw.choice([1, 2, 5, 30, 200])
    words += ["aaaaaa"] * 3 + ["aaaaaaa"] * 40 + ["z" * 500] * 2 + ["z" * 501] * 9 + [None]
    rows = spark.createDataFrame([(w, 1, "x") for w in words], "word string, n int, form string").repartition(4)
    got = [tuple(r) for r in group_variants(rows, 3, 2, 4).collect()]
    assert len(got) == len(set(got))
    assert set(got) == plain_variants(words, 3, 2, 4)


def test_forms_lead_to_the_last_one(spark):
    chain = ["planets", "planet", "plane", "plan"]
    words = [(w,) for i, w in enumerate(chain) for _ in range(3**i)]
    found = {r.word: (r.form, r.root) for r in group_variants(spark.createDataFrame(words, "word string"), 2, 1, 2).collect()}
    assert found == {"planets": ("planet", "plan"), "planet": ("plane", "plan"), "plane": ("plan", "plan"), "plan": (None, "plan")}


def test_no_words(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "12 -- .")], "doc_id long, text string")
    assert group_variants(words_of(docs)).count() == 0


def test_words_keep_capitals_beyond_ascii(spark):
    docs = spark.createDataFrame([(1, "Élan VITAL's ŁódŹ naïve", "old")], "doc_id long, text string, word string")
    assert [tuple(r) for r in words_of(docs).collect()] == [(1, w) for w in ("Élan", "vital", "s", "ód", "naïve")]
