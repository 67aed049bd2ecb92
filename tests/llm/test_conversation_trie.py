"""The conversation trie against a plain version. All chat turns here are made up for these tests."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from geodemand.llm.conversation_trie import prefix_trie

SCHEMA = "conv_id long, turn int, role string, text string, depth string"  # the last one clashes with a new column


def plain_trie(rows, silent=()):
    turns = defaultdict(list)
    for conv, turn, role, text, _ in rows:
        if conv is not None:
            turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    convs = {c: [(r, t) for _, _, r, t in sorted(turns[c])] for c in {*turns, *silent}}
    members, children = defaultdict(list), defaultdict(int)
    for conv, path in convs.items():
        for depth in range(len(path) + 1):
            members[tuple(path[:depth])].append(conv)
    for node in members:
        if node:
            children[node[:-1]] += 1
    leaves, saved = defaultdict(int), defaultdict(int)
    for node, found in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(found) - 1) * len(node[-1][1]) if node else 0
    out = []
    for node, found in members.items():
        ends = ",".join(str(c) for c in sorted(found) if len(convs[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        digest = hashlib.sha256(ends.encode()).hexdigest()
        out.append((min(found), len(node), parent, len(found), children[node], leaves[node], saved[node], digest))
    return sorted(out, key=repr)


def found(trie):
    return sorted((tuple(r) for r in trie.collect()), key=repr)


def made_up_turns():
    draw = random.Random(3)
    rows = []
    for conv in range(60):
        for turn in range(draw.choice([1, 2, 3, 9])):
            rows.append((conv, turn, "user" if turn % 2 == 0 else "assistant", draw.choice(["hi", "héllo", "", None]), "x"))
    rows += [(70, t, "user", "ab" * (t % 3), "x") for t in range(300)]  # one conversation holds most turns
    rows += [(71, t, "user", "ab" * (t % 3), "x") for t in range(250)]
    return [*rows, (72, None, None, "first", "x"), (72, 0, None, "second", "x"), (None, 0, "user", "hi", "x")]


@pytest.mark.parametrize("band", [2, 7, 32, 1000])
def test_trie_equals_plain_version(spark, many_parts, band):
    rows = made_up_turns()
    turns = spark.createDataFrame(rows, SCHEMA).repartition(5)
    silent = spark.createDataFrame([(3,), (80,), (81,), (None,)], "conv_id long")
    assert found(prefix_trie(turns, silent, band)) == plain_trie(rows, (3, 80, 81))


def test_no_conversations(spark):
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0


def test_role_and_text_do_not_run_together(spark):
    turns = spark.createDataFrame([(1, 0, "a", "bc", ""), (2, 0, "ab", "c", "")], SCHEMA)
    assert prefix_trie(turns).where("depth = 1").count() == 2
