"""Enriched orders: one row per order id with calendar parts and its zone.

The zone of a point is the lowest-``objectid`` zone that strictly contains it
(holes excluded). A matched zone's NULL label becomes the text ``'None'``; a
point in no zone, or with a NULL or NaN coordinate, gets ``'DESCONOCIDA'`` /
``'DESCONOCIDO'``. Labels are kept exactly as stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geodemand.functions.expressions import (
    NULL_LABEL,
    UNKNOWN_DISTRICT,
    UNKNOWN_NEIGHBORHOOD,
    parse_event_time,
    partition_label,
)
from geodemand.operators.spatial import (
    DEFAULT_CELL,
    ZoneIndex,
    build_index,
    locate_points,
    ring_edges,
    zone_rings,
)

ENRICHED_COLUMNS = [
    "partition_date",
    "order_id",
    "customer_id",
    "employee_id",
    "quantity_products",
    "latitude",
    "longitude",
    "district",
    "neighborhood",
    "event_date",
    "event_year",
    "event_month",
    "event_day",
    "event_hour",
    "event_minute",
    "event_second",
]

ENRICHED_SCHEMA = (
    "partition_date STRING, order_id STRING, customer_id STRING, employee_id STRING, "
    "quantity_products INT, latitude DOUBLE, longitude DOUBLE, district STRING, "
    "neighborhood STRING, event_date STRING, event_year INT, event_month INT, "
    "event_day INT, event_hour INT, event_minute INT, event_second INT"
)


def zone_index(zones: DataFrame, side: float | None = DEFAULT_CELL) -> ZoneIndex:
    """Grid index of the zone polygons, carrying their raw labels."""
    labels = zones.select(
        F.col("objectid").cast("bigint").alias("key"),
        F.col("identificacion").alias("district"),
        F.col("nombre").alias("neighborhood"),
    )
    edges = ring_edges(zone_rings(zones))
    return build_index(edges, labels, side, ("district", "neighborhood"))


def with_zone(orders: DataFrame, index: ZoneIndex) -> DataFrame:
    """Add ``objectid``, ``district`` and ``neighborhood`` of each order's point."""
    located = locate_points(orders, index, hit="_zone")
    matched = F.col("_zone").isNotNull()
    # The stored label comes first: where there is one, the zone is looked up only once.
    return located.select(
        *[F.col(c) for c in orders.columns],
        F.col("_zone.key").alias("objectid"),
        F.coalesce("_zone.district", F.when(matched, NULL_LABEL).otherwise(UNKNOWN_DISTRICT)).alias("district"),
        F.coalesce("_zone.neighborhood", F.when(matched, NULL_LABEL).otherwise(UNKNOWN_NEIGHBORHOOD)).alias("neighborhood"),
    )


def with_event_time(orders: DataFrame, source: str = "date", name: str = "event_time") -> DataFrame:
    return orders.withColumn(name, parse_event_time(source))


def enrich(kept: DataFrame, index: ZoneIndex, keep: tuple[str, ...] = ()) -> DataFrame:
    """The sixteen enriched columns for deduplicated orders, then the ``keep`` columns."""
    t = F.col("_t")
    df = with_zone(with_event_time(kept, name="_t"), index)
    return df.select(
        partition_label(t).alias("partition_date"),
        "order_id",
        "customer_id",
        "employee_id",
        F.col("quantity_products").cast("int"),
        F.col("latitude").cast("double"),
        F.col("longitude").cast("double"),
        "district",
        "neighborhood",
        F.col("date").alias("event_date"),
        F.year(t).alias("event_year"),
        F.month(t).alias("event_month"),
        F.dayofmonth(t).alias("event_day"),
        F.hour(t).alias("event_hour"),
        F.minute(t).alias("event_minute"),
        F.second(t).alias("event_second"),
        *keep,
    )
