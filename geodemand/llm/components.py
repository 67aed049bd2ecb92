"""Connected components of a graph whose links never leave the executors."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from geodemand.llm.lineage import stored

#: Links that are worth a task of their own.
LINKS_PER_TASK = 5_000


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``id`` and ``component`` (the smallest id it reaches) of each id that is not itself the smallest.

    Each step hangs the neighbours of every id on the smallest of them, first
    the larger neighbours, then the smaller ones. The links turn into one star
    for each component after a few steps, however long the chains were. An id
    with very many neighbours costs one minimum, combined before the shuffle.
    Links with a null end and links of an id to itself say nothing. Steps over
    few links run in few tasks, or the many small shuffles would fill disks
    with nearly empty files.
    """
    edges = stored(
        links.select(F.greatest(a, b).alias("v"), F.least(a, b).alias("u"))
        .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("v") != F.col("u")))
        .distinct()
    )
    tasks = 1 + edges.count() // LINKS_PER_TASK
    mark = None
    while True:
        edges = edges.coalesce(tasks)
        both = edges.union(edges.select("u", "v"))
        least = both.groupBy("v").agg(F.min("u").alias("m")).select("v", F.least("v", "m").alias("m")).coalesce(tasks)
        large = both.where("u > v").join(least, "v").select(F.col("u").alias("v"), F.col("m").alias("u")).distinct().coalesce(tasks)
        least = large.groupBy("v").agg(F.min("u").alias("m")).coalesce(tasks)
        rest = large.join(least, "v").where("u > m").select(F.col("u").alias("v"), F.col("m").alias("u"))
        edges = stored(rest.union(least).distinct().coalesce(tasks))
        now = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("v", "u"))).first()
        if now == mark:
            return edges.select(F.col("v").alias("id"), F.col("u").alias("component"))
        mark = now
