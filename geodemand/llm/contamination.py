"""Find benchmark passages in documents: a prefix-filtered join on word shingles.

An item is cut into windows of n words. A text that contains a window contains
all its shingles, so the rarest one is enough to find it: only that shingle is
indexed. Where it turns up in a text, the window's place follows; it must fit
within the text, and then all its words are compared.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, functions as F

from geodemand.llm.words import ALPHANUMERIC, Words, covered, totals, window_hashes, with_columns

SHINGLE = 3
#: Words of all items that one index may hold; more items are looked up in several passes.
INDEX_WORDS = 2_000_000
FIELDS = "n_words long, n_hit long, hit_words array<int>, item_ids array<string>"


@dataclass
class Windows:
    """Distinct item windows of one length, and the rarest shingle of each."""

    size: int
    shingle: int
    words: np.ndarray  # size word hashes for each window
    items: list[list[str]]
    anchors: np.ndarray  # sorted hashes of the indexed shingles
    offset: np.ndarray  # where the shingle stands in its window, in order of anchors
    window: np.ndarray  # which window, in order of anchors


def cut_items(items: list[tuple[object, bytes | None]], n: int) -> dict[int, tuple[np.ndarray, list[list[str]]]]:
    """Windows of n words by length; an item of fewer words, but not none, is one window."""
    words = Words([text for _, text in items], ALPHANUMERIC, lower=True)
    found: dict[int, dict[bytes, set[str]]] = {}
    for (item, _), start, end in zip(items, words.first[:-1], words.first[1:], strict=True):
        size = min(n, end - start)
        for i in range(start, end - size + 1) if size else ():
            found.setdefault(int(size), {}).setdefault(words.hashes[i : i + size].tobytes(), set()).add(str(item))
    return {
        size: (np.frombuffer(b"".join(w), np.uint64).reshape(-1, size), [sorted(ids) for ids in w.values()])
        for size, w in found.items()
    }


def window_shingles(windows: np.ndarray, k: int) -> np.ndarray:
    """Hashes of the runs of k words in each row of ``windows``."""
    n, size = windows.shape
    begins = (np.arange(n)[:, None] * size + np.arange(size - k + 1)).ravel()
    return window_hashes(windows.ravel(), begins, k).reshape(n, -1)


def count_shingles(docs: DataFrame, text: str, wanted: dict[int, np.ndarray]) -> dict[int, int]:
    """How often each wanted shingle occurs in all texts; the result is as small as ``wanted``."""

    def seen(texts: list[bytes | None]) -> dict[str, object]:
        words = Words(texts, ALPHANUMERIC, lower=True)
        found = []
        for k, keys in wanted.items():
            _, hashes = words.windows(k)
            at = np.searchsorted(keys, hashes)
            found.append(hashes[keys[np.minimum(at, len(keys) - 1)] == hashes])
        keys, counts = np.unique(np.concatenate(found), return_counts=True)
        rows = list(zip(keys.view(np.int64).tolist(), counts.tolist(), strict=True))
        return {"found": [rows, *([[]] * (len(texts) - 1))]}

    counts = with_columns(docs.select(text), text, "found array<struct<shingle: long, n: long>>", seen, keep_text=False)
    rows = counts.select(F.inline("found")).groupBy("shingle").agg(F.sum("n").alias("n")).collect()
    return {r["shingle"] % (1 << 64): r["n"] for r in rows}


def build_index(docs: DataFrame, text: str, items: list[tuple[object, bytes | None]], n: int) -> list[Windows]:
    """Index each window under the shingle that is rarest in ``docs``."""
    cut = cut_items(items, n)
    shingles = {size: window_shingles(w, min(SHINGLE, size)) for size, (w, _) in cut.items()}
    wanted: dict[int, np.ndarray] = {}
    for size, hashes in shingles.items():
        k = min(SHINGLE, size)
        wanted[k] = np.union1d(wanted.get(k, np.zeros(0, np.uint64)), hashes)
    if not wanted:
        return []
    counts = count_shingles(docs, text, wanted)
    index = []
    for size, (words, ids) in cut.items():
        rarity = np.array([counts.get(x, 0) for x in shingles[size].ravel().tolist()]).reshape(shingles[size].shape)
        # A window with a shingle that no text has occurs in none.
        live = np.flatnonzero(rarity.min(axis=1) > 0)
        best = rarity[live].argmin(axis=1)
        anchors = shingles[size][live, best]
        order = np.argsort(anchors, kind="stable")
        if len(live):
            index.append(Windows(size, min(SHINGLE, size), words, ids, anchors[order], best[order], live[order]))
    return index


def find_windows(words: Words, index: Windows) -> tuple[np.ndarray, np.ndarray]:
    """Where windows of the index occur: first words, and which window."""
    begins, hashes = words.windows(index.shingle)
    low = np.searchsorted(index.anchors, hashes, "left")
    some = np.flatnonzero(index.anchors[np.minimum(low, len(index.anchors) - 1)] == hashes)
    low, n = low[some], np.searchsorted(index.anchors, hashes[some], "right") - low[some]
    entry = np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())
    start = np.repeat(begins[some], n) - index.offset[entry]
    text = np.repeat(words.text_of_word()[begins[some]], n)
    fits = (start >= words.first[text]) & (start + index.size <= words.first[text + 1])
    start, window = start[fits], index.window[entry[fits]]
    for i in range(index.size):
        equal = words.hashes[start + i] == index.words[window, i]
        start, window = start[equal], window[equal]
    return start, window


def mark_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item: str = "item_id",
    item_text: str = "text",
    n: int = 10,
    keep_text: bool = True,
) -> DataFrame:
    """``docs`` with how much of each text stands in benchmark items.

    Adds ``n_words``, ``n_hit`` (words inside an occurrence of an item window
    of ``n`` words), ``hit_words`` (their places), ``item_ids`` (items with such windows, sorted as strings)
    and ``contaminated``. Case of A-Z and punctuation don't matter. A null or
    empty text has no words and is clean; null or wordless items match
    nothing; repeated items and rows are each judged as they stand. Input
    columns named like the new ones are replaced.

    The index is broadcast. Its size is counted first: items of more than
    ``INDEX_WORDS`` words are looked up in several passes over the texts, each
    adding its hits to those before.
    """
    items = benchmark.select(F.col(item).alias("id"), F.col(item_text).cast("binary").alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + int(size // (4 * INDEX_WORDS))
    spark = docs.sparkSession
    marked = docs
    for block in range(blocks):
        part = items if blocks == 1 else items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block)
        index = build_index(docs, text, [(r["id"], r["text"]) for r in part.collect()], n)
        shared = spark.sparkContext.broadcast(index)
        last = block == blocks - 1

        def look_up(texts: list[bytes | None], shared=shared) -> dict[str, object]:
            words = Words(texts, ALPHANUMERIC, lower=True)
            hit = np.zeros(len(words), bool)
            found: list[set[str]] = [set() for _ in texts]
            for windows in shared.value:
                start, which = find_windows(words, windows)
                hit |= covered(len(words), start, windows.size)
                pairs = np.unique(np.stack([words.text_of_word()[start], which], 1), axis=0)
                for i, w in pairs.tolist():
                    found[i].update(windows.items[w])
            bounds = words.first
            return {
                "n_words": words.counts(),
                "n_hit": totals(hit, bounds),
                "item_ids": [sorted(x) for x in found],
                "hit_words": [np.flatnonzero(hit[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)],
            }

        before = marked.withColumnsRenamed({"item_ids": "__items", "hit_words": "__hit"}) if block else marked
        marked = with_columns(before, text, FIELDS, look_up, keep_text or not last)
        if block:
            marked = (
                marked.withColumn("item_ids", F.array_sort(F.array_union("item_ids", "__items")))
                .withColumn("hit_words", F.array_union("hit_words", "__hit"))
                .withColumn("n_hit", F.size("hit_words").cast("long"))
                .drop("__items", "__hit")
            )
    return marked.withColumn("contaminated", F.col("n_hit") > 0)
