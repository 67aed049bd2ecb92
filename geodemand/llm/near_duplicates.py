"""Groups of near-equal texts, found with SetSketch registers and confirmed on full sets.

A text is the set of its word shingles. Every register holds, on an exponential
scale and cut off at both ends, the least value that a random function takes on
the set. Two sets agree in a register about as often as they share elements, so
sets that agree in a whole band of registers become candidates. The registers
of a pair and the known sizes then give its most likely similarity, and what
could still be a match is compared element by element.

A bucket of n candidates is never turned into its n * n / 2 pairs: all of it is
compared with one member. What that leaves apart is parted by ``link_apart``
into smaller buckets until nothing linked can stand in two groups.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from geodemand.llm.components import connected_components
from geodemand.llm.lineage import small, stored
from geodemand.llm.words import Words, mix, with_columns

_BASE = 1.001
_RATE = 20.0
_TOP = (1 << 16) - 1


@dataclass(frozen=True)
class Matching:
    """Which texts are linked, and how hard to look for them.

    Texts are linked if they share ``percent`` percent of their ``shingle``-word
    shingles. Bands of ``rows`` registers miss a pair of similarity s with a
    chance of (1 - s ** rows) ** bands: 4 in 10 million at 85 percent.
    """

    shingle: int = 3
    percent: int = 85
    bands: int = 20
    rows: int = 4


def shingle_sets(texts: list[bytes | None], k: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of all texts in a row, and where each text's begin.

    A text of fewer than k words, but not none, has its whole sequence as its one shingle.
    """
    words = Words(texts, lower=True)
    begins, hashes = words.windows(k)
    at = np.searchsorted(begins, words.first)
    n = words.counts()
    whole = words.whole() if (n < k).any() else None
    sets = [
        np.unique(hashes[a:b]) if b > a else whole[i : i + 1] if n[i] else hashes[:0]
        for i, (a, b) in enumerate(zip(at[:-1], at[1:], strict=True))
    ]
    return np.concatenate(sets), np.cumsum([0, *map(len, sets)])


def registers(elements: np.ndarray, starts: np.ndarray, m: int) -> np.ndarray:
    """m registers for each non-empty set; sets begin at ``starts``."""
    factors = mix(np.arange(1, m + 1, dtype=np.uint64)) | np.uint64(1)
    least = np.empty((len(starts), m), np.uint64)
    for i, factor in enumerate(factors):
        least[:, i] = np.minimum.reduceat(elements * factor, starts)
    drawn = -np.log1p(-np.minimum(least / 2.0**64, 1 - 2.0**-53)) / _RATE
    level = np.floor(1 - np.log(np.maximum(drawn, 1e-300)) / np.log(_BASE))
    return np.clip(level, 0, _TOP).astype("<u2")


def sketch(docs: DataFrame, text: str, how: Matching) -> DataFrame:
    """``docs`` with the size of each text's set, two numbers that name the set, its registers and bands."""
    m = how.bands * how.rows

    def of(texts: list[bytes | None]) -> dict[str, object]:
        elements, at = shingle_sets(texts, how.shingle)
        n = np.diff(at)
        some = np.flatnonzero(n)
        found: dict[str, object] = {"n_shingles": n}
        names = np.zeros((2, len(texts)), np.uint64)
        rows: list[bytes | None] = [None] * len(texts)
        bands: list[np.ndarray | None] = [None] * len(texts)
        if len(some):
            names[0, some] = np.add.reduceat(mix(elements), at[some])
            names[1, some] = np.add.reduceat(mix(elements ^ np.uint64(0x5555555555555555)), at[some])
            values = registers(elements, at[some], m)
            banded = values.reshape(len(some), how.bands, how.rows).astype(np.uint64)
            keys = np.zeros((len(some), how.bands), np.uint64) + np.arange(1, how.bands + 1, dtype=np.uint64)
            for i in range(how.rows):
                keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + banded[:, :, i])
            for i, row, band in zip(some, values, keys.view(np.int64), strict=True):
                rows[i], bands[i] = row.tobytes(), band
        return found | {"set_a": names[0].view(np.int64), "set_b": names[1].view(np.int64), "registers": rows, "bands": bands}

    fields = "n_shingles long, set_a long, set_b long, registers binary, bands array<long>"
    return with_columns(docs, text, fields, of, keep_text=False)


def could_match(how: Matching):
    """A column function: whether two sets, by registers and sizes, could reach the similarity.

    The likelihood of the registers is taken at the similarity that suits them
    best and at the one asked for. A pair is given up if the first is more than
    e ** 14 times the second.
    """
    asked = how.percent / 100
    steps = np.linspace(0, 1, 101)

    @F.pandas_udf("boolean")
    def judge(a: pd.Series, b: pd.Series, n_a: pd.Series, n_b: pd.Series) -> pd.Series:
        if not len(a):
            return pd.Series([], dtype=bool)
        x = np.frombuffer(b"".join(a), "<u2").reshape(len(a), -1)
        y = np.frombuffer(b"".join(b), "<u2").reshape(len(b), -1)
        more, less = (x > y).sum(axis=1)[:, None], (x < y).sum(axis=1)[:, None]
        u = (n_a / (n_a + n_b)).to_numpy()[:, None]
        top = np.minimum(u / (1 - u), (1 - u) / u)  # sizes alone allow no more

        def likelihood(j: np.ndarray) -> np.ndarray:
            p = lambda s: -np.log1p(-np.clip(s, 1e-9, 1 - 1e-9) * (_BASE - 1) / _BASE) / np.log(_BASE)
            up, down = p(u - (1 - u) * j), p(1 - u - u * j)
            return more * np.log(up) + less * np.log(down) + (x.shape[1] - more - less) * np.log(np.maximum(1 - up - down, 1e-9))

        best = likelihood(steps * top).max(axis=1)
        return pd.Series((top[:, 0] >= asked - 1e-9) & (likelihood(np.minimum(asked, top))[:, 0] > best - 14))

    return judge


def full_sets(ids: DataFrame, docs: DataFrame, how: Matching) -> DataFrame:
    """``id`` and ``shingles`` of the wanted texts only, made anew from ``docs``."""

    def of(texts: list[bytes | None]) -> dict[str, object]:
        elements, at = shingle_sets(texts, how.shingle)
        return {"shingles": np.split(elements.view(np.int64), at[1:-1])}

    wanted = small(stored(ids.distinct()))
    needed = with_columns(docs.join(wanted, "id"), "text", "shingles array<long>", of, keep_text=False)
    return stored(needed.dropDuplicates(["id"]))


def confirmed(pairs: DataFrame, sets: DataFrame, docs: DataFrame, how: Matching) -> DataFrame:
    """The pairs (a, b) of ids whose full sets are similar enough.

    ``sets`` has id, n_shingles and registers of each distinct set; ``docs`` the
    texts by id. Sets are made anew, and only for the texts that a pair needs.
    """
    one, two = (
        sets.select(F.col("id").alias(x), F.col("n_shingles").alias(f"n_{x}"), F.col("registers").alias(f"r_{x}"))
        for x in "ab"
    )
    likely = stored(
        pairs.join(one, "a").join(two, "b").where(could_match(how)("r_a", "r_b", "n_a", "n_b")).select("a", "b", "n_a", "n_b")
    )
    full = full_sets(likely.select(F.explode(F.array("a", "b")).alias("id")), docs, how)
    shared = F.size(F.array_intersect("s_a", "s_b"))
    return (
        likely.join(full.select(F.col("id").alias("a"), F.col("shingles").alias("s_a")), "a")
        .join(full.select(F.col("id").alias("b"), F.col("shingles").alias("s_b")), "b")
        .where(100 * shared >= how.percent * (F.col("n_a") + F.col("n_b") - shared))
        .select("a", "b")
    )


def mixed_buckets(members: DataFrame, groups: DataFrame) -> DataFrame:
    """``bucket``, ``id`` and ``group`` in the buckets whose members stand in more than one group."""
    grouped = members.join(groups, "id", "left").select("bucket", "id", F.coalesce("component", "id").alias("group"))
    mixed = grouped.groupBy("bucket").agg(F.min("group").alias("g"), F.max("group").alias("h")).where("g < h")
    return stored(grouped.join(mixed.select("bucket"), "bucket").select("bucket", "id", "group"))


def link_apart(members: DataFrame, groups: DataFrame, docs: DataFrame, how: Matching, steps: int = 1) -> DataFrame:
    """``groups`` (id, component), joined wherever two members of a bucket are linked.

    All members of a bucket are compared with one text L: the smallest id of
    their groups, most often what the others were copied from. Let x be one that is not linked with
    L. Then x can be linked with a y only if they share elements outside L, or
    if y is smaller than L by enough to make up for what x lacks. So x is
    compared with such smaller members, and filed under its first elements
    outside L; members that meet there form the next buckets. Edited copies of
    one text rarely share an edit, so a large group of them costs a comparison
    for each copy instead of one for each pair. Whatever still meets after
    ``steps`` steps is compared pair by pair.
    """
    members = mixed_buckets(members, groups)
    if members.isEmpty():
        return groups
    sets = full_sets(members.select(F.explode(F.array("id", "group")).alias("id")), docs, how).withColumn("n", F.size("shingles"))
    one, two = (
        sets.select(F.col("id").alias(x), F.col("shingles").alias(f"s_{x}"), F.col("n").alias(f"n_{x}")) for x in "ab"
    )
    as_links = lambda g: g.select(F.col("id").alias("a"), F.col("component").alias("b"))
    # In whole numbers: a and b are linked if (100 + percent) * shared >= percent * (n_a + n_b).
    weight, part = F.lit(100 + how.percent), F.lit(how.percent)
    linked = weight * F.size(F.array_intersect("s_a", "s_b")) >= part * (F.col("n_a") + F.col("n_b"))
    for _ in range(steps):
        sized = members.join(sets.select("id", "n"), "id")
        first = sized.groupBy("bucket").agg(F.min("group").alias("b"), F.min("n").alias("least_n"))
        pairs = sized.join(first, "bucket").where("id != b").groupBy(F.col("id").alias("a"), "b").agg(F.min("least_n").alias("least_n"))
        shared = F.col("n_a") - F.size("outside")
        lacking = F.ceil((part * (F.col("n_a") + F.col("least_n")) - weight * shared) / weight)
        filed = F.greatest(F.size("outside") - F.greatest(lacking, F.lit(1)) + 1, F.lit(0)).cast("int")
        compared = stored(
            pairs.join(one, "a")
            .join(two, "b")
            .withColumn("outside", F.array_sort(F.array_except("s_a", "s_b")))
            .select(
                "a",
                "b",
                linked.alias("linked"),
                F.slice("outside", 1, filed).alias("filed"),
                F.floor(weight * shared / part - F.col("n_a")).alias("most_n"),
                "least_n",
            )
        )
        smaller = (
            compared.where("NOT linked AND most_n >= least_n")
            .groupBy(F.col("a").alias("id"))
            .agg(F.max("most_n").alias("most_n"))
            .join(members, "id")
            .select("bucket", F.col("id").alias("a"), "most_n")
            .join(sized.select("bucket", F.col("id").alias("b"), "n"), "bucket")
            .where("n <= most_n AND a != b")
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
            .distinct()
        )
        links = compared.where("linked").select("a", "b").union(smaller.join(one, "a").join(two, "b").where(linked).select("a", "b"))
        groups = connected_components(as_links(groups).union(links))
        filed = compared.select(F.col("a").alias("id"), "b", F.explode("filed").alias("element"))
        members = mixed_buckets(filed.select(F.xxhash64("b", "element").alias("bucket"), "id"), groups)
        if members.isEmpty():
            return groups
    grouped = members.select("bucket", F.col("id").alias("a"), F.col("group").alias("g"))
    other = grouped.select("bucket", F.col("a").alias("b"), F.col("g").alias("h"))
    rest = stored(grouped.join(other, "bucket").where("a > b AND g != h").select("a", "b").distinct())
    links = rest.join(one, "a").join(two, "b").where(linked).select("a", "b")
    return connected_components(as_links(groups).union(links))


def group_near_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text", how: Matching = Matching()) -> DataFrame:
    """Group texts that are linked, directly or through others.

    Returns for each row of ``docs`` its id, ``n_shingles`` (the size of its
    set), ``component_id`` (the smallest id it can reach, itself included) and
    ``kept`` (whether that is its own). Words stand between ASCII white space,
    without the case of A-Z. Texts without words are linked with nothing. Rows
    with a null id form no group: they have no component and are kept. Rows that
    repeat an id count as copies of one text if their texts agree.
    """
    rows = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    sketches = stored(sketch(rows, "text", how))
    named = sketches.where("n_shingles > 0 AND id IS NOT NULL")
    # Equal sets are one from here on, so thousands of exact copies cost one row.
    sets = stored(
        named.groupBy("set_a", "set_b").agg(
            F.min("id").alias("id"),
            F.first("n_shingles").alias("n_shingles"),
            F.first("registers").alias("registers"),
            F.first("bands").alias("bands"),
        )
    )
    members = sets.select("id", F.explode("bands").alias("band"))
    buckets = members.groupBy("band").agg(F.min("id").alias("least"), F.count(F.lit(1)).alias("n")).where("n > 1")
    members = stored(members.join(buckets, "band").select("band", "id", "least"))
    stars = members.where("id > least").select(F.col("id").alias("a"), F.col("least").alias("b")).distinct()
    links = stored(confirmed(stars, sets, rows, how))
    groups = link_apart(members.select(F.col("band").alias("bucket"), "id"), connected_components(links), rows, how)
    of_set = sets.join(groups, "id", "left").select(
        F.col("set_a").alias("a"), F.col("set_b").alias("b"), F.coalesce("component", "id").alias("component_id")
    )
    linked = (F.col("set_a") == F.col("a")) & (F.col("set_b") == F.col("b")) & (F.col("n_shingles") > 0) & F.col("id").isNotNull()
    component = F.coalesce("component_id", "id")
    return sketches.join(of_set, linked, "left").select(
        F.col("id").alias(id),
        "n_shingles",
        component.alias("component_id"),
        F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"),
    )
