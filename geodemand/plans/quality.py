"""Data-quality reports: conflicting copies, quarantine, label audit, NULL profile.

These expose what deduplication, time parsing and the zone join would
otherwise hide: ids whose copies disagree, files that fail validation, zone
labels that split or merge report rows, and NULL or sentinel counts per column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geodemand.functions.expressions import (
    DIGITS_PATTERN,
    UNKNOWN_DISTRICT,
    UNKNOWN_NEIGHBORHOOD,
    NULL_LABEL,
    parse_event_time,
)
from geodemand.operators.dedup import ORDER_KEYS
from geodemand.operators.spatial import ZoneIndex, locate_points

VERSION_FIELDS = ["customer_id", "employee_id", "quantity_products", "date", "latitude", "longitude"]


def conflicting_order_copies(feed: DataFrame) -> DataFrame:
    """Order ids whose copies disagree in some order field.

    Versions are counted with a two-level aggregation (id and version, then
    id): grouping treats NULL as equal to NULL and NaN as equal to NaN.
    """
    rows = feed.where(F.col("order_id").isNotNull())
    per_version = rows.groupBy("order_id", *VERSION_FIELDS).agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("arrived_at").alias("first_arrival"),
        F.max("arrived_at").alias("last_arrival"),
        F.min("quantity_products").alias("qmin"),
        F.max("quantity_products").alias("qmax"),
    )
    return (
        per_version.groupBy("order_id")
        .agg(
            F.sum("copies").cast("bigint").alias("copies"),
            F.count(F.lit(1)).alias("versions"),
            F.min("first_arrival").alias("first_arrival"),
            F.max("last_arrival").alias("last_arrival"),
            F.min("qmin").cast("int").alias("quantity_min"),
            F.max("qmax").cast("int").alias("quantity_max"),
        )
        .where(F.col("versions") >= 2)
    )


def route_landed_files(feed: DataFrame, service_index: ZoneIndex) -> DataFrame:
    """Each distinct landing file's row with ``status`` and its first failed rule.

    Rules, in order: missing_order_id, duplicate_order (not the earliest copy
    of its id by arrival, then file name), bad_date, bad_quantity, bad_id,
    no_point, outside_city. Status is ``clean`` when all pass, else
    ``quarantined``.
    """
    # A file is a repeat unless it holds the earliest copy of its id. Files that
    # do are found from the narrow keys and meet the others on the file name:
    # whole rows travel once, and neither missing nor busy ids gather in a task.
    earliest = (
        feed.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.min(F.struct(*ORDER_KEYS)).alias("first"))
        .select("first.file_name", F.lit(True).alias("_first"))
    )
    checked = feed.dropDuplicates(["file_name"]).join(earliest, "file_name", "left")
    lat, lon = F.col("latitude"), F.col("longitude")
    no_point = lat.isNull() | lon.isNull() | F.isnan(lat) | F.isnan(lon)
    bad_id = (
        F.col("customer_id").isNull()
        | F.col("employee_id").isNull()
        | ~F.col("customer_id").rlike(DIGITS_PATTERN)
        | ~F.col("employee_id").rlike(DIGITS_PATTERN)
    )
    located = locate_points(checked, service_index, hit="_area")
    reason = (
        F.when(F.col("order_id").isNull(), "missing_order_id")
        .when(F.col("_first").isNull(), "duplicate_order")
        .when(parse_event_time("date").isNull(), "bad_date")
        .when(F.col("quantity_products").isNull() | (F.col("quantity_products") < 1), "bad_quantity")
        .when(bad_id, "bad_id")
        .when(no_point, "no_point")
        .when(F.col("_area").isNull(), "outside_city")
    )
    return located.select(*feed.columns, reason.alias("reason")).withColumn(
        "status", F.when(F.col("reason").isNull(), "clean").otherwise("quarantined")
    )


def quarantine_decisions(feed: DataFrame, service_index: ZoneIndex) -> DataFrame:
    """One row per distinct landing file: file_name, order_id, status, reason."""
    return route_landed_files(feed, service_index).select("file_name", "order_id", "status", "reason")


def zone_label_audit(zones: DataFrame) -> DataFrame:
    """One row per (district, name) pair of the zone table, NULL counting as a value."""
    pairs = zones.groupBy(
        F.col("identificacion").alias("district"), F.col("nombre").alias("neighborhood")
    ).agg(
        F.count(F.lit(1)).alias("zone_count"),
        F.array_sort(F.collect_list(F.col("objectid").cast("bigint"))).alias("objectids"),
    )
    spread = (
        zones.where(F.col("nombre").isNotNull())
        .groupBy(F.col("nombre").alias("neighborhood"))
        .agg(F.countDistinct("identificacion").alias("name_districts"))
    )
    return pairs.join(spread, "neighborhood", "left").select(
        "district",
        "neighborhood",
        "zone_count",
        "objectids",
        (F.col("district").isNull() | F.col("neighborhood").isNull()).alias("null_label"),
        F.coalesce(F.col("name_districts"), F.lit(0)).cast("bigint").alias("name_districts"),
    )


def order_quality_profile(zoned: DataFrame) -> DataFrame:
    """NULL and sentinel counts for each enriched order column, in one pass."""
    def nulls(c: str) -> F.Column:
        return F.count_if(F.col(c).isNull())

    checks = {
        "order_id": (nulls("order_id"), F.lit(0)),
        "customer_id": (nulls("customer_id"), F.lit(0)),
        "employee_id": (nulls("employee_id"), F.lit(0)),
        "quantity_products": (nulls("quantity_products"), F.lit(0)),
        "latitude": (nulls("latitude"), F.count_if(F.isnan("latitude"))),
        "longitude": (nulls("longitude"), F.count_if(F.isnan("longitude"))),
        "event_date": (nulls("date"), F.lit(0)),
        "event_time": (nulls("event_time"), F.lit(0)),
        "district": (
            nulls("district"),
            F.count_if(F.col("district").isin(NULL_LABEL, UNKNOWN_DISTRICT)),
        ),
        "neighborhood": (
            nulls("neighborhood"),
            F.count_if(F.col("neighborhood").isin(NULL_LABEL, UNKNOWN_NEIGHBORHOOD)),
        ),
    }
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, (n, s) in enumerate(checks.values()):
        aggs += [n.cast("bigint").alias(f"n{i}"), s.cast("bigint").alias(f"s{i}")]
    wide = zoned.agg(*aggs)
    stack = ", ".join(f"'{name}', n{i}, s{i}" for i, name in enumerate(checks))
    return wide.select(
        "rows",
        F.expr(f"stack({len(checks)}, {stack}) AS (column_name, null_count, sentinel_count)"),
    ).select("column_name", "rows", "null_count", "sentinel_count")
