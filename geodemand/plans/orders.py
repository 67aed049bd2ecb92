"""Shared inputs of the report jobs: kept orders, their time and their zone.

Each report asks only for the order columns it needs, so the deduplication
shuffle carries no unused columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geodemand.functions.expressions import parse_event_time
from geodemand.operators.dedup import kept_orders
from geodemand.operators.spatial import ZoneIndex
from geodemand.plans.enrich import with_zone

TIME_PARTS = ["year", "month", "day", "hour", "minute", "second"]


def timed_orders(
    feed: DataFrame, columns: Sequence[str], keep_arrival: bool = False
) -> DataFrame:
    """Kept orders with ``event_time`` (strictly parsed) and ``approved_date``."""
    cols = list(dict.fromkeys([*columns, "date"]))
    kept = kept_orders(feed, cols, keep_arrival=keep_arrival)
    return kept.withColumn("event_time", parse_event_time("date")).withColumn(
        "approved_date", F.to_date("event_time")
    )


def zoned_orders(
    feed: DataFrame, index: ZoneIndex, columns: Sequence[str], keep_arrival: bool = False
) -> DataFrame:
    """Kept, timed orders with ``objectid``, ``district`` and ``neighborhood``."""
    cols = list(dict.fromkeys([*columns, "latitude", "longitude"]))
    return with_zone(timed_orders(feed, cols, keep_arrival), index)


def orders_from_enriched(enriched: DataFrame) -> DataFrame:
    """Report input from the enriched-orders table: no second dedup or zone join.

    The enriched table already holds one row per order id with its zone; this
    restores the raw ``date`` text, and puts the ``event_time`` and
    ``approved_date`` the reports group on together from the calendar parts,
    which costs far less than parsing the text for each report.
    """
    return (
        enriched.withColumnRenamed("event_date", "date")
        .withColumn("event_time", F.make_timestamp(*[f"event_{part}" for part in TIME_PARTS]))
        .withColumn("approved_date", F.make_date("event_year", "event_month", "event_day"))
    )
