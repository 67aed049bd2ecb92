"""Remove long passages that an earlier document already has.

The corpus is its own reference, so nothing about it fits into one index. It is
cut into ranges of document ids instead. A range settles its own repeats and
sends out the hash of each distinct run of k words once, sorted and packed. The
hashes meet by value; each range gets back one bit for each hash it sent: does
an earlier range have it? Only then are the covered words cut from the texts.

A passage that a third of all documents share costs one hash for each range, so
no task gathers its copies.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T
from pyspark.sql.pandas.types import to_arrow_schema

from geodemand.llm.ranges import byte_ranges
from geodemand.llm.words import CHUNK_BYTES, Words, covered, totals

#: Bytes of text in one range; its windows must fit into one task.
RANGE_BYTES = 6 << 20
#: Ranges for each part of the hashes. A part holds a few million of them.
RANGES_PER_PART = 4
SENT = "part int, range int, n long, planes binary"


def pack_sorted(values: np.ndarray) -> bytes:
    """Sorted 64-bit values as differences, byte plane by byte plane: the high planes are nearly all zero."""
    steps = np.diff(values, prepend=np.uint64(0))
    return steps.view(np.uint8).reshape(-1, 8).T.tobytes()


def unpack_sorted(planes: bytes) -> np.ndarray:
    return np.cumsum(np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(8, -1).T).view(np.uint64).ravel(), dtype=np.uint64)


class Range:
    """The texts of one range of ids, in order, and their runs of k words."""

    def __init__(self, table: pa.Table, k: int):
        self.table = table.sort_by([("__id", "ascending"), ("__text", "ascending")])
        ids = self.table["__id"].to_pylist()
        self.texts = self.table["__text"].to_pylist()
        self.k = k
        sizes = np.cumsum([0, *(len(t or b"") for t in self.texts)])
        self.cuts = [0]
        while self.cuts[-1] < len(ids):
            last = self.cuts[-1]
            self.cuts.append(max(last + 1, int(np.searchsorted(sizes, sizes[last] + CHUNK_BYTES, "right")) - 1))
        # Rows of one id are one document; a null id has no place in the order and takes no part.
        rank = np.cumsum([0, *(a != b for a, b in zip(ids[1:], ids[:-1], strict=True))]) if ids else np.zeros(0, int)
        hashes, document = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        self.known = np.array([i is not None for i in ids], bool)
        for a, b in zip(self.cuts[:-1], self.cuts[1:], strict=True):
            begins, found, row = self.windows(Words(self.texts[a:b]), a)
            hashes.append(found)
            document.append(rank[row])
        self.hashes, document = np.concatenate(hashes), np.concatenate(document)
        order = np.argsort(self.hashes, kind="stable")  # earlier documents stay first
        ordered = self.hashes[order]
        new = np.ones(len(order), bool)
        new[1:] = ordered[1:] != ordered[:-1]
        self.distinct = ordered[new]
        group = np.cumsum(new) - 1
        self.which = np.empty(len(order), np.int64)
        self.which[order] = group
        self.repeated = np.empty(len(order), bool)
        self.repeated[order] = document[order] > document[order][new][group]

    def windows(self, words: Words, first_row: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        begins, hashes = words.windows(self.k)
        row = words.text_of_word()[begins] + first_row
        takes_part = self.known[row]
        return begins[takes_part], hashes[takes_part], row[takes_part]

    def cut(self, earlier: np.ndarray) -> tuple[list[int], list[int], list[bytes | None]]:
        """Words, removed words and what is left of each text; ``earlier`` tells for each distinct hash."""
        repeated = self.repeated | earlier[self.which]
        n_words, n_removed, kept, done = [], [], [], 0
        for a, b in zip(self.cuts[:-1], self.cuts[1:], strict=True):
            words = Words(self.texts[a:b])
            begins, _, _ = self.windows(words, a)
            gone = covered(len(words), begins[repeated[done : done + len(begins)]], self.k)
            done += len(begins)
            n_words += words.counts().tolist()
            removed = totals(gone, words.first)
            n_removed += removed.tolist()
            for i, text in enumerate(self.texts[a:b]):
                kept.append(without(text, words, i, gone) if removed[i] else text)
        return n_words, n_removed, kept


def without(text: bytes, words: Words, i: int, gone: np.ndarray) -> bytes:
    """``text`` without its words marked in ``gone``, and the white space after each."""
    a, b, at = words.first[i], words.first[i + 1], words.at[i]
    flags = np.concatenate([[False], gone[a:b], [False]])
    edges = np.flatnonzero(flags[1:] != flags[:-1]) + a
    starts = np.append(words.starts[a:b], at + len(text)) - at
    kept, last = [], 0
    for start, end in zip(starts[edges[::2] - a], starts[edges[1::2] - a], strict=True):
        kept.append(text[last:start])
        last = end
    return b"".join([*kept, text[last:]])


def remove_repeats(docs: DataFrame, id: str = "doc_id", text: str = "text", k: int = 50, digest: bool = False) -> DataFrame:
    """``docs`` without the passages of ``k`` words or more that a smaller id has too.

    Each word is cut that lies in a run of k words which also stands in a
    document with a smaller id, judged on the texts as they came in. The first
    copy of a passage stays. Words stand between ASCII white space. Adds
    ``n_words`` and ``n_removed``; with ``digest``, the text makes way for
    ``kept_sha256`` of the kept words, joined by single spaces. Null texts have
    no words and stay null. Rows with a null id are neither cut nor a reason to
    cut; rows with equal ids are no reason for each other. Input columns named
    like the new ones are replaced.

    Runs of words are compared by 64-bit hashes: among n distinct ones, about
    n * n / 2**65 pairs agree by chance.
    """
    new = "n_words long, n_removed long" + (", kept_sha256 string" if digest else "")
    added = T.StructType.fromDDL(new)
    names = {f.name.lower() for f in added} | ({text.lower()} if digest else set())
    rest = [f for f in docs.schema if f.name.lower() not in names]
    schema = T.StructType(rest + list(added))
    arrow = to_arrow_schema(schema)
    carried = docs.select(
        *(docs[f"`{f.name}`"] for f in rest if f.name != text),
        docs[f"`{id}`"].alias("__id"),
        docs[f"`{text}`"].cast("binary").alias("__text"),
    )
    placed, ranges = byte_ranges(carried, "__id", "__text", RANGE_BYTES, "__range")
    # Rows without an id take no part, so they may be dealt out anywhere.
    anywhere = F.floor(F.rand(1) * ranges).cast("int")
    placed = placed.withColumn("__range", F.when(F.col("__id").isNull(), anywhere).otherwise(F.col("__range")))
    parts = 1 + ranges // RANGES_PER_PART
    bounds = [((i << 64) // parts) for i in range(1, parts)]

    def send(key: tuple[pa.Scalar], table: pa.Table) -> pa.Table:
        hashes = Range(table, k).distinct
        at = [0, *np.searchsorted(hashes, np.array(bounds, np.uint64)), len(hashes)]
        rows = [(i, a, b) for i, (a, b) in enumerate(zip(at[:-1], at[1:], strict=True)) if b > a]
        return pa.table(
            {
                "part": pa.array([i for i, _, _ in rows], pa.int32()),
                "range": pa.array([key[0].as_py()] * len(rows), pa.int32()),
                "n": pa.array([b - a for _, a, b in rows], pa.int64()),
                "planes": pa.array([pack_sorted(hashes[a:b]) for _, a, b in rows], pa.binary()),
            }
        )

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("range")
        hashes = np.concatenate([unpack_sorted(x.as_py()) for x in table["planes"]])
        order = np.argsort(hashes, kind="stable")  # earlier ranges stay first
        earlier = np.zeros(len(hashes), bool)
        earlier[order[1:]] = hashes[order[1:]] == hashes[order[:-1]]
        ends = np.cumsum(table["n"].to_numpy())
        bits = [np.packbits(x).tobytes() for x in np.split(earlier, ends[:-1])]
        return table.set_column(3, "planes", pa.array(bits, pa.binary()))

    def finish(texts: pa.Table, marks: pa.Table) -> pa.Table:
        if not texts.num_rows:
            return arrow.empty_table()
        own = Range(texts, k)
        marks = marks.sort_by("part")
        bits = [np.unpackbits(np.frombuffer(m["planes"], np.uint8), count=m["n"]) for m in marks.to_pylist()]
        n_words, n_removed, kept = own.cut(np.concatenate([np.zeros(0, np.uint8), *bits]).astype(bool))
        columns = {"n_words": n_words, "n_removed": n_removed, text: kept}
        if digest:
            columns["kept_sha256"] = [hashlib.sha256(b" ".join((t or b"").split())).hexdigest() for t in kept]
        make = lambda f: pa.array(columns[f.name], pa.binary()).cast(f.type) if f.name == text else pa.array(columns[f.name], f.type)
        return pa.table([make(f) if f.name in columns else own.table[f.name] for f in arrow], schema=arrow)

    sent = placed.groupBy("__range").applyInArrow(send, SENT)
    marks = sent.groupBy("part").applyInArrow(compare, SENT)
    return placed.groupBy("__range").cogroup(marks.groupBy("range")).applyInArrow(finish, schema)
