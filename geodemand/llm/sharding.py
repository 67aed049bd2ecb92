"""Assign rows to weighted shards by rendezvous hashing, and number them within a shard.

Every shard draws a score for a row's key and the best score wins. A new shard
can only win rows for itself, so growing from n to n + 1 equal shards moves
about 1 row in n + 1 and no row between old shards.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard of ``key``: shard i gets a share of the keys in proportion to ``weights[i]``.

    The draw of shard i is ``-ln(u) / weight`` with u uniform in (0, 1) from a
    hash of key and shard; the smallest draw wins, ties go to the lower shard.
    It depends on nothing else. A null key is a key of its own.
    """
    if not weights or min(weights) <= 0:
        raise ValueError("weights must be positive, one for each shard")
    draws = [
        F.struct(
            (-F.log((F.shiftrightunsigned(F.xxhash64(key, F.lit(i)), 11) + 0.5) / float(1 << 53)) / float(w)).alias("draw"),
            F.lit(i).alias("shard"),
        )
        for i, w in enumerate(weights)
    ]
    return (F.least(*draws) if len(draws) > 1 else draws[0])["shard"]


def with_slots(rows: DataFrame, shard: str = "shard", slot: str = "slot", buckets: int = 64) -> DataFrame:
    """``rows`` with a gapless number from 0 for each row of a shard.

    A shard can hold more rows than one task should sort, so each is cut into
    hash ``buckets``: rows are numbered within a bucket, after the counts of
    the buckets before it. Rows equal in all columns are counted first and
    written out again at the end, so that many copies of one row are no load.
    Let ``buckets`` grow with the rows of a shard.
    """
    columns = rows.columns
    distinct = (
        rows.groupBy(*columns)
        .agg(F.count(F.lit(1)).alias("__copies"))
        .withColumn("__bucket", F.pmod(F.xxhash64(*columns), F.lit(buckets)).cast("int"))
    )
    before = Window.partitionBy(shard).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        distinct.groupBy(shard, "__bucket")
        .agg(F.sum("__copies").alias("__rows"))
        .withColumn("__offset", F.coalesce(F.sum("__rows").over(before), F.lit(0)))
        .select(F.col(shard).alias("__shard"), F.col("__bucket").alias("__of"), "__offset")
    )
    within = (
        Window.partitionBy(shard, "__bucket").orderBy(*columns).rowsBetween(Window.unboundedPreceding, -1)
    )
    first = F.col("__offset") + F.coalesce(F.col("__earlier"), F.lit(0))
    return (
        distinct.withColumn("__earlier", F.sum("__copies").over(within))
        .join(offsets, F.col(shard).eqNullSafe(F.col("__shard")) & (F.col("__bucket") == F.col("__of")))
        .select(*columns, F.explode(F.sequence(first, first + F.col("__copies") - 1)).alias(slot))
    )
