"""Zone, employee, daily and dashboard reports over kept orders.

Inputs are the frames built in ``geodemand.plans.orders``: kept orders with
``event_time``/``approved_date`` and, where a report needs places, ``district``
and ``neighborhood``. Aggregations that meet hot keys (one rep sells about a
tenth of all orders) are plain ``groupBy`` aggregates, which Spark combines
map-side before the shuffle; "latest row per key" is a ``max`` of a struct for
the same reason, never a window over the whole key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geodemand.functions.expressions import (
    UNLOCATED_NEIGHBORHOODS,
    UNRESOLVED_DISTRICTS,
    id_value,
    ratio_half_up,
)
from geodemand.operators.quantiles import approx_percentiles, exact_percentiles, quartile_band

UNIT_PRICE = 2000


def unresolved(district: str = "district") -> F.Column:
    return F.col(district).isin(UNRESOLVED_DISTRICTS)


def located(neighborhood: str = "neighborhood") -> F.Column:
    return F.col(neighborhood).isNotNull() & ~F.col(neighborhood).isin(UNLOCATED_NEIGHBORHOODS)


def zone_demand_ranking(zoned: DataFrame, zones: DataFrame, centroids: DataFrame) -> DataFrame:
    """Units per (district, neighborhood), dense-ranked, with each zone's centroid.

    The ranking window is global but runs over one row per label pair, which is
    bounded by the zone table plus the two unresolved pairs.
    """
    totals = zoned.groupBy("district", "neighborhood").agg(
        F.sum("quantity_products").cast("bigint").alias("total_products")
    )
    ranked = totals.withColumn(
        "ranking",
        F.dense_rank().over(Window.orderBy(F.col("total_products").desc_nulls_last())).cast("int"),
    )
    places = zones.select(
        F.col("objectid").alias("key"),
        F.col("identificacion").alias("district"),
        F.col("nombre").alias("neighborhood"),
    ).join(centroids.select("key", "centroid_lon", "centroid_lat"), "key")
    return (
        ranked.join(places, ["district", "neighborhood"], "left")
        .select(
            "district",
            "neighborhood",
            "total_products",
            "ranking",
            F.col("centroid_lon").alias("longitude"),
            F.col("centroid_lat").alias("latitude"),
        )
        .orderBy("ranking", "district", "neighborhood")
    )


def daily_operations(timed: DataFrame) -> DataFrame:
    """Orders, units and mean units per order for each order day."""
    agg = timed.groupBy("approved_date").agg(
        F.count("order_id").alias("total_orders"),
        F.sum("quantity_products").cast("bigint").alias("total_products"),
    )
    return agg.select(
        "approved_date",
        "total_orders",
        "total_products",
        ratio_half_up("total_products", "total_orders", 2).alias("avg_products_per_order"),
    )


def daily_inconsistencies(zoned: DataFrame) -> DataFrame:
    """Per order day: orders, unresolved-district orders and their fraction.

    One conditional aggregate replaces the aggregate-and-join of two counts.
    Orders without a date always show 0 errors.
    """
    agg = zoned.groupBy("approved_date").agg(
        F.count("order_id").alias("total_orders"),
        F.count_if(F.col("order_id").isNotNull() & unresolved()).alias("_errors"),
    )
    errors = F.when(F.col("approved_date").isNull(), F.lit(0).cast("bigint")).otherwise(F.col("_errors"))
    return agg.select(
        "approved_date",
        "total_orders",
        errors.alias("total_error_orders"),
    ).select(
        "approved_date",
        "total_orders",
        "total_error_orders",
        F.coalesce(ratio_half_up("total_error_orders", "total_orders", 3), F.lit(0.0)).alias(
            "percent_errors"
        ),
    )


def daily_reports(zoned: DataFrame) -> DataFrame:
    """Daily operations and inconsistency figures side by side, in one pass."""
    agg = zoned.groupBy("approved_date").agg(
        F.count("order_id").alias("total_orders"),
        F.sum("quantity_products").cast("bigint").alias("total_products"),
        F.count_if(F.col("order_id").isNotNull() & unresolved()).alias("_errors"),
    )
    errors = F.when(F.col("approved_date").isNull(), F.lit(0).cast("bigint")).otherwise(F.col("_errors"))
    return agg.select(
        "approved_date",
        "total_orders",
        "total_products",
        ratio_half_up("total_products", "total_orders", 2).alias("avg_products_per_order"),
        errors.alias("total_error_orders"),
    ).withColumn(
        "percent_errors",
        F.coalesce(ratio_half_up("total_error_orders", "total_orders", 3), F.lit(0.0)),
    )


def employee_totals(kept: DataFrame) -> DataFrame:
    return kept.groupBy("employee_id").agg(
        F.sum("quantity_products").cast("bigint").alias("total_products")
    )


def employee_performance(
    kept: DataFrame,
    employees: DataFrame,
    unit_price: float = UNIT_PRICE,
    rank_error: float | None = None,
    totals: DataFrame | None = None,
) -> DataFrame:
    """Units per employee id, quartile band (1 is best) and commission owed.

    Cut-offs are exact by default; pass ``rank_error`` for the sketch. The
    totals are read once for the cut-offs and once for the rows; pass them
    cached (``employee_totals(kept).cache()``) to compute them only once.
    """
    if totals is None:
        totals = employee_totals(kept)
    probs = [0.25, 0.5, 0.75]
    if rank_error is None:
        cuts = exact_percentiles(totals, "total_products", probs)
    else:
        cuts = approx_percentiles(totals, "total_products", probs, rank_error)
    staff = employees.select(
        F.col("employee_id").alias("_eid"), "name", F.col("comission").cast("double")
    )
    out = (
        totals.withColumn("performance_quartile", quartile_band("total_products", cuts).cast("int"))
        .withColumn("_eid", id_value("employee_id"))
        .join(staff, "_eid", "left")
        .select(
            "employee_id",
            "total_products",
            "performance_quartile",
            "name",
            "comission",
            F.round(
                F.col("total_products").cast("decimal(38,0)")
                * F.lit(unit_price).cast("decimal(20,4)")
                * F.col("comission").cast("decimal(20,10)"),
                2,
            )
            .cast("double")
            .alias("commission_amount"),
        )
        .orderBy(F.col("performance_quartile").asc(), F.col("total_products").desc_nulls_last(),
                 F.col("employee_id").asc_nulls_first())
    )
    return out


def employee_quartiles_approx(kept: DataFrame, rank_error: float = 0.1) -> list:
    totals = employee_totals(kept)
    return approx_percentiles(totals, "total_products", [0.25, 0.5, 0.75], rank_error)


def employee_last_location(zoned: DataFrame, employees: DataFrame) -> DataFrame:
    """Time, point and zone of each employee id's latest order.

    Latest: greatest time, NULL times last, ties by order_id descending. A
    ``max`` over a struct ordered that way is combined map-side, so the busiest
    rep's orders never meet in one task.
    """
    latest = zoned.groupBy("employee_id").agg(
        F.max(
            F.struct(
                F.col("event_time").isNotNull().alias("has_time"),
                F.col("event_time").alias("t"),
                F.col("order_id").alias("oid"),
                "district",
                "neighborhood",
                "latitude",
                "longitude",
            )
        ).alias("m")
    )
    staff = employees.select(F.col("employee_id").alias("_eid"), "name", "phone", "email")
    return (
        latest.withColumn("_eid", id_value("employee_id"))
        .join(staff, "_eid", "left")
        .select(
            "employee_id",
            F.col("m.district").alias("district"),
            F.col("m.neighborhood").alias("neighborhood"),
            F.col("m.latitude").alias("latitude"),
            F.col("m.longitude").alias("longitude"),
            F.col("m.t").alias("last_location"),
            "name",
            "phone",
            "email",
        )
    )


def top_neighborhoods(zoned: DataFrame, k: int = 10) -> DataFrame:
    """The k located neighborhoods with most units, ties by name (binary order)."""
    totals = zoned.where(located()).groupBy("neighborhood").agg(
        F.sum("quantity_products").cast("bigint").alias("units")
    )
    top = totals.orderBy(F.col("units").desc_nulls_last(), F.col("neighborhood").asc()).limit(k)
    w = Window.orderBy(F.col("units").desc_nulls_last(), F.col("neighborhood").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "neighborhood", "units")


def sales_by_hour_weekday(timed: DataFrame) -> DataFrame:
    return (
        timed.where(F.col("event_time").isNotNull())
        .groupBy(
            F.dayofweek("event_time").alias("weekday"), F.hour("event_time").alias("hour")
        )
        .agg(
            F.count("order_id").alias("orders"),
            F.sum("quantity_products").cast("bigint").alias("units"),
        )
    )


def district_metrics(
    zoned: DataFrame,
    grain: str = "month",
    start: str | None = None,
    end: str | None = None,
    districts: list[str] | None = None,
) -> DataFrame:
    """Orders and units by district and period, within a date range and district list."""
    df = zoned.where(F.col("event_time").isNotNull())
    day = F.to_date("event_time")
    if start is not None:
        df = df.where(day >= F.to_date(F.lit(start)))
    if end is not None:
        df = df.where(day <= F.to_date(F.lit(end)))
    if districts is not None:
        df = df.where(F.col("district").isin(list(districts)))
    return df.groupBy(
        "district", F.to_date(F.date_trunc(grain, "event_time")).alias("period")
    ).agg(
        F.count("order_id").alias("orders"),
        F.sum("quantity_products").cast("bigint").alias("units"),
    )


def zone_daily_demand(zoned: DataFrame) -> DataFrame:
    return (
        zoned.where(F.col("event_time").isNotNull())
        .groupBy("district", "neighborhood", F.col("approved_date").alias("day"))
        .agg(
            F.count("order_id").alias("orders"),
            F.sum("quantity_products").cast("bigint").alias("units"),
        )
    )


def arrival_lag_profile(timed_with_arrival: DataFrame, utc_offset_hours: int = -5) -> DataFrame:
    """Per order day, how late the kept copy's file landed after the order time.

    Order times are local wall-clock values held as UTC; adding the zone
    offset turns them into instants.
    """
    local_secs = F.unix_seconds("event_time") - F.lit(utc_offset_hours * 3600)
    lag = F.unix_seconds("arrived_at") - local_secs
    return (
        timed_with_arrival.where(F.col("event_time").isNotNull())
        .withColumn("_lag", lag)
        .groupBy(F.col("approved_date").alias("order_date"))
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.count_if(F.col("_lag") > 3600).alias("late_1h"),
            F.count_if(F.col("_lag") > 86400).alias("late_1d"),
            F.count_if(F.col("_lag") < 0).alias("negative"),
            F.max("_lag").cast("bigint").alias("max_lag_s"),
        )
    )


# Kilometres per degree of latitude (mean Earth radius 6371.0088 km).
KM_PER_DEGREE = 111.195


def zone_demand_density(zoned: DataFrame, zones: DataFrame, centroids: DataFrame) -> DataFrame:
    """Orders and units per zone polygon and month, and units per square kilometre.

    Orders are counted on the zone that contains them (by ``objectid``, so
    zones sharing a label stay apart); orders in no zone or without a time
    are left out. A zone's area in km² scales its planar area in square
    degrees by the local length of a degree of longitude (cosine of the
    centroid latitude), which is accurate for city-sized zones.
    """
    monthly = (
        zoned.where(F.col("objectid").isNotNull() & F.col("event_time").isNotNull())
        .groupBy("objectid", F.to_date(F.date_trunc("month", "event_time")).alias("month"))
        .agg(
            F.count("order_id").alias("orders"),
            F.sum("quantity_products").cast("bigint").alias("units"),
        )
    )
    km2 = (
        F.col("area") * F.lit(KM_PER_DEGREE) * F.lit(KM_PER_DEGREE)
        * F.cos(F.radians("centroid_lat"))
    )
    places = zones.select(
        F.col("objectid").cast("bigint").alias("objectid"),
        F.col("identificacion").alias("district"),
        F.col("nombre").alias("neighborhood"),
    ).join(
        centroids.select(F.col("key").alias("objectid"), km2.alias("area_km2")), "objectid"
    )
    return monthly.join(places, "objectid").select(
        "objectid",
        "district",
        "neighborhood",
        "month",
        "orders",
        "units",
        "area_km2",
        F.when(F.col("area_km2") > 0, F.col("units") / F.col("area_km2")).alias("units_per_km2"),
    )
