"""Customer and employee profiles, and orders naming no master row.

Order ids are text; a master id is named only by all-digit text of its value
(``id_value``). Profiles aggregate kept orders per named id first, so the
join meets one row per id, and customers that buy far more than the rest are
combined map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geodemand.functions.expressions import DIGITS_PATTERN, id_value

def order_stats(timed: DataFrame, id_column: str) -> DataFrame:
    """Per named master id: first/last time, order count, unit sum/min/max."""
    return (
        timed.withColumn("_id", id_value(id_column))
        .where(F.col("_id").isNotNull())
        .groupBy("_id")
        .agg(
            F.min("event_time").alias("first_time"),
            F.max("event_time").alias("last_time"),
            F.count("order_id").alias("total_orders"),
            F.sum("quantity_products").cast("bigint").alias("total_products"),
            F.min("quantity_products").cast("int").alias("min_quantity_sold"),
            F.max("quantity_products").cast("int").alias("max_quantity_sold"),
        )
    )


def _as_of(as_of: str):
    ts = F.to_timestamp(F.lit(as_of))
    return ts, F.to_date(ts)


def customer_profiles(timed: DataFrame, customers: DataFrame, as_of: str) -> DataFrame:
    """One row per customer some kept order names; others are left out."""
    return customer_rows(order_stats(timed, "customer_id"), customers, as_of)


def customer_rows(stats: DataFrame, customers: DataFrame, as_of: str) -> DataFrame:
    """Customer profile rows from per-id order figures (``_id`` keyed)."""
    ts, day = _as_of(as_of)
    stats = stats.withColumnRenamed("_id", "customer_id")
    return customers.join(stats, "customer_id", "inner").select(
        F.col("customer_id").cast("bigint"),
        "name",
        "phone",
        "email",
        "address",
        F.col("first_time").alias("first_purchase"),
        F.col("last_time").alias("last_purchase"),
        "total_orders",
        "total_products",
        "min_quantity_sold",
        "max_quantity_sold",
        ts.alias("load_date"),
        F.datediff(day, F.to_date("first_time")).cast("int").alias("days_as_customer"),
    )


def employee_profiles(timed: DataFrame, employees: DataFrame, as_of: str) -> DataFrame:
    """One row per employee; those without sales get NULL figures and load_date."""
    return employee_rows(order_stats(timed, "employee_id"), employees, as_of)


def employee_rows(stats: DataFrame, employees: DataFrame, as_of: str) -> DataFrame:
    """Employee profile rows from per-id order figures (``_id`` keyed)."""
    ts, day = _as_of(as_of)
    stats = (
        stats
        .withColumnRenamed("_id", "employee_id")
        .withColumn("_matched", F.lit(True))
    )
    return employees.join(stats, "employee_id", "left").select(
        F.col("employee_id").cast("bigint"),
        "name",
        "phone",
        "email",
        "address",
        F.col("comission").cast("double"),
        F.col("first_time").alias("first_sale"),
        F.col("last_time").alias("last_sale"),
        "total_orders",
        "total_products",
        "min_quantity_sold",
        "max_quantity_sold",
        F.when(F.col("_matched"), ts).alias("load_date"),
        F.datediff(day, F.to_date("first_time")).cast("int").alias("days_since_first_sale"),
    )


def unmatched_reference_ids(
    kept: DataFrame, customers: DataFrame, employees: DataFrame
) -> DataFrame:
    """Kept orders whose customer or employee id names no master row, by cause."""

    def check(kind: str, id_column: str, master: DataFrame, master_key: str) -> DataFrame:
        ids = master.select(F.col(master_key).alias("_mid")).distinct()
        df = kept.select(
            F.lit(kind).alias("kind"),
            F.col(id_column).alias("id_text"),
            id_value(id_column).alias("_mid"),
            "quantity_products",
        )
        digits = F.col("id_text").rlike(DIGITS_PATTERN)
        # NULL and malformed ids need no lookup; keeping them out of the join
        # also keeps their (possibly large) NULL-key group off one partition.
        bad = df.where(~digits | F.col("id_text").isNull()).select(
            "kind",
            "id_text",
            F.when(F.col("id_text").isNull(), "null").otherwise("malformed").alias("cause"),
            "quantity_products",
        )
        # All-digit ids that are too large for BIGINT have no value and no row.
        unknown = (
            df.where(digits)
            .join(ids, "_mid", "left_anti")
            .select("kind", "id_text", F.lit("unknown").alias("cause"), "quantity_products")
        )
        return bad.unionByName(unknown)

    both = check("customer", "customer_id", customers, "customer_id").unionByName(
        check("employee", "employee_id", employees, "employee_id")
    )
    return both.groupBy("kind", "cause").agg(
        F.count(F.lit(1)).alias("orders"),
        (
            F.countDistinct("id_text")
            + F.max(F.when(F.col("id_text").isNull(), 1).otherwise(0))
        ).cast("bigint").alias("distinct_ids"),
        F.sum("quantity_products").cast("bigint").alias("units"),
    )
