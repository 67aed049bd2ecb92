"""Jobs over whole tables against plain versions: digests, counts and flags of every document."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from geodemand.llm import jobs, repeats, tokens

SPACED = re.compile(r"[^\x20\x09-\x0D]+")
ALPHANUMERIC = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def small(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def windows(words, k):
    return [tuple(words[i : i + k]) for i in range(len(words) - k + 1)]


@pytest.fixture(scope="module")
def tables(data_root):
    return f"{data_root}/odd"


@pytest.fixture(scope="module")
def texts(spark, tables):
    rows = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text").collect()
    return sorted((r.doc_id, r.text) for r in rows)


def test_repeated_passages(spark, tables, texts, monkeypatch):
    monkeypatch.setattr(repeats, "RANGE_BYTES", 50_000)
    first, expected = {}, {}
    words = {i: SPACED.findall(t or "") for i, t in texts}
    for i, found in words.items():
        for window in windows(found, 50):
            first.setdefault(window, i)
    for i, found in words.items():
        gone = [False] * len(found)
        for at, window in enumerate(windows(found, 50)):
            if first[window] < i:
                gone[at : at + 50] = [True] * 50
        kept = " ".join(w for w, g in zip(found, gone, strict=True) if not g)
        expected[i] = (len(found), sum(gone), hashlib.sha256(kept.encode()).hexdigest())
    found = jobs.remove_repeated_passages(spark, tables).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in found} == expected and len(found) == len(texts)


def test_benchmark_passages(spark, tables, texts):
    items = {}
    for r in spark.read.parquet(f"{tables}/benchmark.parquet").collect():
        words = ALPHANUMERIC.findall(small(r.text))
        for window in windows(words, min(10, len(words))) if words else ():
            items.setdefault(window, set()).add(r.item_id)
    lengths = {len(w) for w in items}
    expected = {}
    for i, text in texts:
        words = ALPHANUMERIC.findall(small(text))
        hit, held = [False] * len(words), set()
        for k in lengths:
            for at, window in enumerate(windows(words, k)):
                if window in items:
                    hit[at : at + k] = [True] * k
                    held |= items[window]
        digest = hashlib.sha256(",".join(sorted(str(x) for x in held if x is not None)).encode()).hexdigest()
        expected[i] = (len(words), sum(hit), len(held), digest, any(hit))
    found = jobs.decontaminate_documents(spark, tables).collect()
    assert {r.doc_id: tuple(r)[1:6] for r in found} == expected and len(found) == len(texts)


def test_quality_measures(spark, tables, texts):
    expected = {}
    for i, text in texts:
        words = SPACED.findall(text or "")
        lines = [line for line in (text or "").split("\n") if SPACED.search(line)]
        often = Counter(windows(words, 3))
        again = set()
        for at, window in enumerate(windows(words, 3)):
            if often[window] > 1:
                again |= {at, at + 1, at + 2}
        failed = len(words) < 50 or 100 * len(again) > 50 * len(words)
        symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
        expected[i] = (len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(again), failed)
    found = jobs.judge_documents(spark, tables).collect()
    assert {r.doc_id: tuple(r)[1:7] for r in found} == expected
    assert not any(r.kept and r.base_failed for r in found)


def test_token_files(spark, tables, texts, monkeypatch):
    from tokenizers import Tokenizer

    monkeypatch.setattr(tokens, "PART_BYTES", 60_000)
    encode = Tokenizer.from_file(tokens.default_vocabulary()).encode
    start, expected = 0, {}
    for i, text in texts:
        ids = np.array([*encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        expected[i] = (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    found = jobs.store_documents_as_tokens(spark, tables).collect()
    assert {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in found} == expected


def test_toxicity_is_learnt_only_from_its_own_share(spark, tables, texts):
    found = {r.doc_id: r for r in jobs.score_toxicity(spark, tables).collect()}
    assert set(found) == {i for i, _ in texts}
    for i, row in found.items():
        assert row.held_out == (zlib.crc32(str(i).encode()) % 4 == 2)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
