"""Deduplication of an order stream whose state forgets ids after a delay.

A watermark would drop every order that arrives late, also the first of its id.
Here the state is a list of recent ids for each of a fixed number of buckets.
An id leaves the list once its bucket has seen an order that arrived more than
the delay later, so the state holds the ids of about one delay, whatever the
length of the stream. Orders are judged in order of arrival, so the result does
not depend on how files fall into micro-batches.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, functions as F, types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from geodemand.functions.shipping import ship_by_value

STATE = "ids ARRAY<STRING>, arrivals ARRAY<BIGINT>"


def first_within(
    orders: Iterable[tuple[str | None, int]], known: dict[str | None, int], delay: int
) -> tuple[list[bool], dict[str | None, int]]:
    """Which orders (id and arrival, sorted by arrival) pass, and the ids to remember.

    ``known`` has the arrival of the last order that passed for each recent id.
    An order passes unless one of its id passed that arrived at most ``delay`` away.
    """
    passed, newest = [], max(known.values(), default=None)
    known = dict(known)
    for id, arrival in orders:
        last = known.get(id)
        new = last is None or abs(arrival - last) > delay
        passed.append(new)
        if new:
            known[id] = arrival if last is None else max(arrival, last)
        newest = arrival if newest is None else max(newest, arrival)
    return passed, {id: arrival for id, arrival in known.items() if arrival >= newest - delay}


def drop_recent_repeats(orders: DataFrame, days: float, buckets: int) -> DataFrame:
    """The streamed ``orders`` without copies that arrive within ``days`` of one that passed.

    All null ids are one id. A bucket's orders of one micro-batch are judged
    together in memory, so choose more ``buckets`` for larger micro-batches;
    their number is part of the stream's checkpoint.
    """
    ship_by_value(sys.modules[__name__])
    delay = int(days * 86_400_000_000)
    # Text keeps null and NaN apart on the way through pandas.
    text = orders.select(
        F.pmod(F.xxhash64("order_id"), F.lit(buckets)).alias("_bucket"),
        F.unix_micros("arrived_at").alias("_arrival"),
        *(F.col(f.name).cast("string").alias(f.name) for f in orders.schema if f.name != "arrived_at"),
    )
    names = [f.name for f in orders.schema if f.name != "arrived_at"]
    passing = T.StructType([T.StructField("_arrival", T.LongType()), *(T.StructField(n, T.StringType()) for n in names)])

    def judge(key: tuple[int], batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        rows = pd.concat(batches, ignore_index=True).sort_values(["_arrival", "file_name"], kind="stable")
        rows = rows.astype({n: object for n in names})
        rows = rows.where(rows.notna(), None)
        known = dict(zip(*state.get, strict=True)) if state.exists else {}
        passed, known = first_within(zip(rows["order_id"], rows["_arrival"].astype(int), strict=True), known, delay)
        state.update((list(known), [int(v) for v in known.values()]))
        yield rows.loc[passed, ["_arrival", *names]]

    found = text.groupBy("_bucket").applyInPandasWithState(judge, passing, STATE, "append", GroupStateTimeout.NoTimeout)
    typed = {f.name: F.col(f.name).cast(f.dataType).alias(f.name) for f in orders.schema if f.name != "arrived_at"}
    arrival = F.timestamp_micros("_arrival").alias("arrived_at")
    return found.select(*(typed.get(f.name, arrival) for f in orders.schema))
