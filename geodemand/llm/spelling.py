"""Spelling variants: rare words that are one letter away from a frequent one.

All words form two tries, one read forwards and one read backwards, whose nodes
are numbered. A word cut at one place is a pair of numbers: the node of what
stands before the cut and the node of what stands after it. Words that differ
in one letter have such a pair in common when that letter is skipped; a word
that lacks a letter of another one has, whole, the pair that the other has when
it skips the letter. So a group of equal pairs holds exact neighbours only, and
no more of them than the alphabet has letters.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from geodemand.llm.lineage import stored
from geodemand.llm.ordered import PART, sorted_parts, walk

#: Words are runs of these letters: ASCII and the second half of Latin-1.
LETTERS = "[A-Za-zÀ-ÿ]+"
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def words_of(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with one row for each word of its texts, as ``word``, instead of the text.

    Only A to Z become small letters. A null text has no words.
    """
    low = F.translate(F.col(text), _CAPITALS, _CAPITALS.lower())
    rest = [f"`{c}`" for c in docs.columns if c.lower() not in (text.lower(), "word")]
    return docs.select(*rest, F.explode(F.regexp_extract_all(low, F.lit(LETTERS), F.lit(0))).alias("word"))


def _shared(a: str, b: str) -> int:
    """Letters that two words have in common from their beginning."""
    n, most = 0, min(len(a), len(b))
    while n < most and a[n] == b[n]:
        n += 1
    return n


class Branch:
    """The way from the root of a trie to a word, when words are added in order."""

    def __init__(self, word: str = "", nodes: list[int] | None = None, used: int = 0):
        self.word, self.nodes, self.used = word, nodes or [0], used

    def add(self, word: str, known: int | None = None) -> None:
        """Go to ``word``; numbers are used up for all letters but the first ``known`` ones."""
        shared = _shared(self.word, word)
        known = shared if known is None else known
        new = range(self.used + 1, self.used + 1 + len(word) - known)
        self.nodes = self.nodes[: shared + 1] + list(new[shared - known :])
        self.used += len(new)
        self.word = word


def number_nodes(words: DataFrame, key: str, name: str) -> DataFrame:
    """``words`` with the trie nodes that its distinct texts ``key`` pass, as a list ``name`` from the root (0) on.

    Numbers grow in the order of ``key``: the last node of a text is larger than
    that of every text before it.
    """

    def summarise(batches: Iterator[pa.RecordBatch]) -> bytes:
        first, branch = None, Branch()
        for batch in batches:
            for word in batch.column(key).to_pylist():
                first = word if first is None else first
                branch.add(word)
        return json.dumps([first, branch.word, branch.nodes, branch.used]).encode()

    def begin(parts: list[bytes]) -> list[Branch]:
        states, state = [], Branch()
        for first, last, nodes, used in map(json.loads, parts):
            states.append(state)
            known = min(_shared(state.word, first), _shared(first, last))
            own = [state.used + node for node in nodes[known + 1 :]]
            state = Branch(last, state.nodes[: known + 1] + own, state.used + used)
        return states

    def step(branch: Branch, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: int | None = 0  # a part numbers its first word as if nothing stood before it
        for batch in batches:
            found = []
            for word in batch.column(key).to_pylist():
                branch.add(word, known)
                known = None
                found.append(branch.nodes)
            kept = batch.drop_columns([PART])
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(found, pa.list_(pa.int64()))], names=[*kept.schema.names, name])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in words.schema)
    return walk(sorted_parts(words, key), summarise, begin, step, f"{fields}, `{name}` array<long>")


def cuts(words: DataFrame) -> DataFrame:
    """Every way to cut a word in two, whole or with one letter skipped, as a pair of trie nodes.

    ``once`` marks a skipped letter that differs from the one before it: skipping
    any letter of a run of equal ones leaves the same word.
    """
    letters, last = F.split("word", ""), F.size("after") - 1
    pair = lambda i, skipped, once: F.struct(
        F.get("before", i).alias("head"),
        F.get("after", last - i - skipped).alias("tail"),
        F.lit(bool(skipped)).alias("skips"),
        once.alias("once"),
    )
    skip = lambda i: pair(i, 1, (i == 0) | (F.get(letters, i) != F.get(letters, i - 1)))
    whole = lambda i: pair(i, 0, F.lit(False))
    each = F.concat(F.transform(F.sequence(F.lit(0), last - 1), skip), F.transform(F.sequence(F.lit(0), last), whole))
    return words.select("id", "n", F.explode(each).alias("cut")).select("id", "n", "cut.*")


def near_words(words: DataFrame) -> DataFrame:
    """``id``, ``n_near`` and ``best`` (its ``n`` and negative ``id``) of each word that has a near one."""
    group = F.collect_list(F.struct("n", "id", "skips", "once"))

    def near(a: Column) -> Column:
        match = lambda b: (a.skips & b.skips & (a.id != b.id)) | (a.once & ~b.skips) | (~a.skips & b.once)
        return F.filter("members", match)

    of = lambda a: F.struct(
        a.id.alias("id"),
        F.size(near(a)).alias("n_near"),
        F.array_max(F.transform(near(a), lambda b: F.struct(b.n.alias("n"), (-b.id).alias("minus_id")))).alias("best"),
    )
    groups = cuts(words).groupBy("head", "tail").agg(group.alias("members")).where(F.size("members") > 1)
    found = groups.select(F.inline(F.transform("members", of))).where("n_near > 0")
    return found.groupBy("id").agg(F.sum("n_near").alias("n_near"), F.max("best").alias("best"))


def last_forms(forms: DataFrame, most: int, ratio: int) -> DataFrame:
    """``id`` and ``root`` of each row of ``forms`` (``id``, ``form_id``), following forms to the last.

    A form is ``ratio`` times as frequent as its word, and no word comes more
    than ``most`` times, which bounds the steps. Each round doubles them.
    """
    links = forms.select("id", F.col("form_id").alias("root"))
    steps = max(1, math.ceil(math.log(max(most, 2)) / math.log(ratio)))
    for _ in range(math.ceil(math.log2(steps)) if steps > 1 else 0):
        onward = links.select(F.col("id").alias("root"), F.col("root").alias("next"))
        links = stored(links.join(onward, "root", "left").select("id", F.coalesce("next", "root").alias("root")))
    return links


def group_variants(words: DataFrame, least_length: int = 6, least_count: int = 5, ratio: int = 5) -> DataFrame:
    """The usual form of each word, judged by how often it and its near words come.

    ``words`` has one row an occurrence, in column ``word``; nulls and other
    columns are ignored. Words of fewer than ``least_length`` letters or
    ``least_count`` occurrences are left out. Two words are near if one inserted,
    deleted or replaced letter turns one into the other. The ``form`` of a word is
    the most frequent near one (of several, the first in code-point order) if it
    comes at least ``ratio`` (2 or more) times as often; else null. ``root`` is
    the last form on the way from form to form, or the word itself. ``n``,
    ``form_n`` and ``n_near`` count occurrences and near words.
    """
    counted = words.groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least_count)
    frequent = stored(counted.where(F.length("word") >= least_length).withColumn("turned", F.reverse("word")))
    numbered = number_nodes(number_nodes(frequent, "word", "before"), "turned", "after")
    known = stored(numbered.select("word", "n", "before", "after", F.element_at("before", -1).alias("id")))
    near = stored(near_words(known))
    names = known.select("id", "word", "n")
    most = names.agg(F.max("n")).first()[0] or 0
    forms = stored(
        names.join(near, "id")
        .where(F.col("best.n") >= ratio * F.col("n"))
        .select("id", (-F.col("best.minus_id")).alias("form_id"), F.col("best.n").alias("form_n"))
    )
    named = lambda id, word: names.select(F.col("id").alias(id), F.col("word").alias(word))
    roots = last_forms(forms, most, ratio).withColumnRenamed("root", "root_id")
    found = forms.join(roots, "id").join(named("form_id", "form"), "form_id").join(named("root_id", "root"), "root_id")
    return (
        names.join(near.select("id", "n_near"), "id", "left")
        .join(found.select("id", "form", "root", "form_n"), "id", "left")
        .select("word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "form_n")
    )
