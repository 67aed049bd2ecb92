"""A trie of conversations: which of them begin alike, and what sharing those beginnings saves.

A node stands for one sequence of first turns. Its key is a hash of that
sequence, which grows turn by turn as the sorted turns are walked through.
Sums over subtrees run in bands of depth: every node hands its own amounts to
its ancestors within the band, and the finished totals of the topmost nodes of
a band go on to the band above. Those topmost nodes form a trie of their own
that is summed up the same way, so very long conversations cost a few more
steps, and no row is copied more often than a band is high.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from geodemand.llm.lineage import stored
from geodemand.llm.ordered import sorted_parts, walk

#: Depth of one band.
BAND = 32
_PRIME = (1 << 127) - 1
_BASE = 0x5851F42D4C957F2D14057B7EF767814F % _PRIME
ROOT = bytes(16)
PATHS = "conv_id long, depth long, node binary, parent binary, chars long"


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, int, int]]:
    """Conversation, hashed turn and text length of each row."""
    for batch in batches:
        for conv, turn, chars in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "turn_hash", "chars")), strict=True):
            yield conv, int.from_bytes(turn[:16], "big") + 1, chars


def _last_conversation(batches: Iterator[pa.RecordBatch]) -> bytes:
    """The last conversation of a part: its id, turns and their hash, and whether it fills the part."""
    conv, n, node, others = None, 0, 0, False
    for now, turn, _ in _runs(batches):
        if now != conv:
            others, conv, n, node = conv is not None, now, 0, 0
        n, node = n + 1, (node * _BASE + turn) % _PRIME
    return f"{conv} {n} {node} {int(others)}".encode()


def _open_conversations(parts: list[bytes]) -> list[tuple[int | None, int, int]]:
    """The conversation that is under way before each part: its id, turns and their hash."""
    states, state = [], (None, 0, 0)
    for part in parts:
        states.append(state)
        conv, n, node, others = map(int, part.split())
        _, before, hashed = state if state[0] == conv and not others else (conv, 0, 0)
        state = (conv, before + n, (hashed * pow(_BASE, n, _PRIME) + node) % _PRIME)
    return states


def _paths(state: tuple[int | None, int, int], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The node that each turn leads to, and the root for the start of each conversation."""
    conv, depth, node = state
    for batch in batches:
        rows = []
        for now, turn, chars in _runs(iter([batch])):
            if now != conv:
                conv, depth, node = now, 0, 0
                rows.append((conv, 0, ROOT, None, 0))
            parent = node.to_bytes(16, "big")
            depth, node = depth + 1, (node * _BASE + turn) % _PRIME
            rows.append((conv, depth, node.to_bytes(16, "big"), parent, chars))
        columns = list(zip(*rows, strict=True)) or [()] * 5
        kinds = [pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.int64()]
        yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=["conv_id", "depth", "node", "parent", "chars"])


def conversation_paths(turns: DataFrame) -> DataFrame:
    """One row for each conversation and depth: the node it reaches there, and that node's parent."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    hashed = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long"),
        "turn",
        F.unhex(F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text).cast("binary"), 256)).alias("turn_hash"),
        F.length(text).cast("long").alias("chars"),
    )
    return walk(sorted_parts(hashed, "conv_id", "turn", "turn_hash"), _last_conversation, _open_conversations, _paths, PATHS)


def subtree_sums(paths: DataFrame, own: DataFrame, columns: list[str], deepest: int, band: int = BAND) -> DataFrame:
    """``columns`` of ``own``, one row a ``node``, summed over the subtree of each node.

    ``paths`` has ``conv_id``, ``depth`` and ``node`` for all depths up to ``deepest``.
    """
    level = F.floor(F.col("depth") / band)
    upward = Window.partitionBy("conv_id", "level").orderBy("depth")
    rows = paths.select("conv_id", "depth", "node", level.alias("level")).withColumn("above", F.collect_list("node").over(upward))
    total = lambda found: found.groupBy("node").agg(*(F.sum(c).alias(c) for c in columns))
    handed = lambda found: found.select(F.explode("above").alias("node"), *columns)
    inside = total(handed(rows.groupBy("node").agg(F.any_value("above").alias("above")).join(own, "node")))
    if deepest < band:
        return inside
    inside = stored(inside)
    tops = paths.where(F.col("depth") % band == 0).select("conv_id", (F.col("depth") / band).cast("long").alias("depth"), "node")
    whole = stored(subtree_sums(tops, inside.join(tops.select("node").distinct(), "node"), columns, deepest // band, band))
    full_bands = rows.where(F.col("depth") % band == band - 1).select("conv_id", (F.col("level") + 1).alias("depth"), "above")
    below = tops.join(full_bands, ["conv_id", "depth"]).groupBy("node").agg(F.any_value("above").alias("above"))
    lower = total(inside.unionByName(handed(below.join(whole, "node"))))
    return lower.join(whole, "node", "left_anti").unionByName(whole)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the comma-joined ids of each node; its rows come one after another."""
    last, digest = None, None
    done = lambda: pa.record_batch([pa.array([last], pa.binary()), pa.array([digest.hexdigest()])], names=["node", "ends_sha256"])
    for batch in batches:
        for node, conv in zip(batch.column("node").to_pylist(), batch.column("conv_id").to_pylist(), strict=True):
            if node != last:
                if digest:
                    yield done()
                last, digest = node, hashlib.sha256(str(conv).encode())
            else:
                digest.update(b",%d" % conv)
    if digest:
        yield done()


def prefix_trie(turns: DataFrame, without_turns: DataFrame | None = None, band: int = BAND) -> DataFrame:
    """One row for each distinct sequence of first turns, the empty one (the root) included.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; null roles and
    texts count as empty, null turns come first, and turns of equal number
    stand in a fixed order. Rows without a ``conv_id`` are left out.
    ``without_turns`` names further conversations, by ``conv_id``, that may
    have no turn; they belong to the root alone. Other columns are ignored, and
    no conversation gives no row.

    A node is named by its smallest member and ``depth``. ``n_convs`` counts
    the conversations that begin with it, ``n_children`` the different ways in
    which they go on, ``n_leaves`` the ends of the subtree. ``saved_tokens`` are
    the characters of its subtree that need no second pass if every shared
    beginning is stored once. ``ends_sha256`` identifies the conversations that
    end at the node: a hash of their sorted ids, read as a stream.
    """
    paths = conversation_paths(turns)
    if without_turns is not None:
        more = without_turns.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long")).distinct()
        start: dict[str, Column] = {"depth": F.lit(0), "node": F.lit(ROOT), "parent": F.lit(None), "chars": F.lit(0)}
        kinds = {"depth": "long", "node": "binary", "parent": "binary", "chars": "long"}
        silent = more.join(turns.select(F.col("conv_id").cast("long")), "conv_id", "left_anti")
        paths = paths.unionByName(silent.select("conv_id", *(start[c].cast(k).alias(c) for c, k in kinds.items())))
    paths = stored(paths)
    nodes = stored(
        paths.groupBy("depth", "node").agg(
            F.min("conv_id").alias("conv_id"),
            F.count(F.lit(1)).alias("n_convs"),
            F.any_value("parent").alias("parent"),
            F.any_value("chars").alias("chars"),
        )
    )
    deepest = nodes.agg(F.max("depth")).first()[0] or 0
    children = nodes.where("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = nodes.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)))
    own = nodes.select(
        "node",
        (F.col("n_children") == 0).cast("long").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("chars")).alias("saved_tokens"),
    )
    sums = subtree_sums(paths, own, ["n_leaves", "saved_tokens"], deepest, band)
    last = paths.groupBy("conv_id").agg(F.max_by("node", "depth").alias("node"))
    ends = last.repartition("node").sortWithinPartitions("node", "conv_id").mapInArrow(_digests, "node binary, ends_sha256 string")
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    none = hashlib.sha256().hexdigest()
    return (
        nodes.join(sums, "node")
        .join(parents, "parent", "left")
        .join(ends, "node", "left")
        .select(
            "conv_id",
            "depth",
            "parent_conv_id",
            "n_convs",
            "n_children",
            "n_leaves",
            "saved_tokens",
            F.coalesce("ends_sha256", F.lit(none)).alias("ends_sha256"),
        )
    )
