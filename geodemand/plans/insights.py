"""Reports for marketing and field planning: buyer scores, retention, territories and routes.

Busy customers and reps are combined before any shuffle; windows run only over
small parts of one customer or rep (months, or the stops of one hour).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from geodemand.functions.expressions import NULL_LABEL, UNKNOWN_DISTRICT, UNKNOWN_NEIGHBORHOOD, id_value
from geodemand.operators.quantiles import exact_percentiles

EARTH_RADIUS_KM = 6371.0088
REPEAT_SECONDS = 30 * 86400
#: Critical value of the two-sample Kolmogorov-Smirnov test at the 5% level.
SHIFT_LEVEL = 1.358


def _of_master(orders: DataFrame, master: DataFrame, key: str) -> DataFrame:
    """Timed orders whose id text names a row of ``master``, with the id's value in ``key``."""
    named = orders.where(F.col("event_time").isNotNull()).withColumn(key, id_value(key))
    return named.join(master.select(F.col(key).cast("bigint").alias(key)), key, "left_semi")


def customer_segments(profiles: DataFrame, day: str) -> DataFrame:
    """Score each customer profile from 1 to 5 on recency, orders and units; the best fifth gets 5.

    Equal figures get equal scores; a missing figure has none.
    """
    rows = profiles.select(
        "customer_id",
        F.datediff(F.lit(day).cast("date"), F.to_date("last_purchase")).alias("recency_days"),
        "total_orders",
        "total_products",
    )

    def score(worse: Column) -> Column:
        # A customer loses a point for each fifth of all customers that is wholly better.
        cuts = exact_percentiles(rows.select(worse.alias("worse")), "worse", [0.2, 0.4, 0.6, 0.8])
        lost = [F.when(worse > F.lit(cut), 1).otherwise(0) for cut in cuts]
        return F.when(worse.isNotNull(), F.lit(5) - sum(lost[1:], lost[0])).cast("int")

    return rows.select(
        "*",
        score(F.col("recency_days")).alias("recency_score"),
        score(-F.col("total_orders")).alias("orders_score"),
        score(-F.col("total_products")).alias("units_score"),
    )


def repeat_customer_rate(timed: DataFrame, customers: DataFrame) -> DataFrame:
    """Per month, the share of its customers who order again within 30 days of one of its orders.

    Three orders in one month are never all more than 30 days apart, so a
    customer's count, first and last time per month tell all.
    """
    counted = _of_master(timed.where(F.col("order_id").isNotNull()), customers, "customer_id")
    months = counted.groupBy("customer_id", F.trunc("event_time", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n"),
        F.min(F.unix_seconds("event_time")).alias("first"),
        F.max(F.unix_seconds("event_time")).alias("last"),
    )
    following = F.lead("first").over(Window.partitionBy("customer_id").orderBy("month"))
    within = (F.col("n") > 1) & (F.col("last") - F.col("first") <= REPEAT_SECONDS)
    again = (F.col("n") > 2) | within | F.coalesce(following - F.col("last") <= REPEAT_SECONDS, F.lit(False))
    return (
        months.withColumn("again", again)
        .groupBy("month")
        .agg(F.count(F.lit(1)).alias("customers"), F.count_if("again").alias("repeat_customers"))
        .withColumn("repeat_rate", F.col("repeat_customers") / F.col("customers"))
    )


def employee_territory(zoned: DataFrame, employees: DataFrame) -> DataFrame:
    """Districts, neighborhoods and zones each rep delivered to per month, with orders and units."""
    counted = _of_master(zoned, employees, "employee_id")
    places = counted.groupBy(
        "employee_id", F.trunc("event_time", "month").alias("month"), "district", "neighborhood", "objectid"
    ).agg(F.count("order_id").alias("orders"), F.sum("quantity_products").alias("units"))
    known_district = ~F.col("district").isin(NULL_LABEL, UNKNOWN_DISTRICT)
    known_neighborhood = ~F.col("neighborhood").isin(NULL_LABEL, UNKNOWN_NEIGHBORHOOD)
    return places.groupBy("employee_id", "month").agg(
        F.sum("orders").cast("bigint").alias("orders"),
        F.sum("units").cast("bigint").alias("units"),
        F.size(F.collect_set(F.when(known_district, F.col("district")))).cast("bigint").alias("districts"),
        F.size(F.collect_set(F.when(known_neighborhood, F.struct("district", "neighborhood"))))
        .cast("bigint").alias("neighborhoods"),
        F.sort_array(F.collect_set(F.col("objectid").cast("bigint"))).alias("zone_ids"),
    )


def _km(a: str, b: str) -> Column:
    """Great-circle distance between two points with ``latitude`` and ``longitude``."""
    lat_a, lat_b = F.radians(f"{a}.latitude"), F.radians(f"{b}.latitude")
    across = F.radians(F.col(f"{b}.longitude") - F.col(f"{a}.longitude"))
    h = F.pow(F.sin((lat_b - lat_a) / 2), 2) + F.cos(lat_a) * F.cos(lat_b) * F.pow(F.sin(across / 2), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.when(h > 1, 1.0).otherwise(h)))


def _point_before(latitude: str, longitude: str, window: WindowSpec) -> Column:
    """The point of the row before, with null coordinates in the first row."""
    return F.struct(
        F.lag(latitude).over(window).alias("latitude"), F.lag(longitude).over(window).alias("longitude")
    )


def employee_daily_routes(stops: DataFrame, employees: DataFrame) -> DataFrame:
    """Distance each rep covers per day from stop to stop.

    Stops are chained within each hour first and the hours then joined, so no
    task sorts a busy rep's whole day. Windows get plain columns: what they
    compute from others would travel through the shuffle a second time.
    """
    rows = _of_master(stops, employees, "employee_id").select(
        "employee_id", F.date_trunc("hour", "event_time").alias("hour"), "event_time", "order_id", "latitude", "longitude"
    )
    in_hour = Window.partitionBy("employee_id", "hour").orderBy("event_time", F.col("order_id").asc_nulls_first())
    hours = (
        rows.withColumn("before", _point_before("latitude", "longitude", in_hour))
        .withColumn("stop", F.struct("event_time", "order_id", "latitude", "longitude"))
        .groupBy("employee_id", "hour")
        .agg(
            F.count(F.lit(1)).alias("stops"),
            F.min("stop").alias("first"),
            F.max("stop").alias("last"),
            F.sum(_km("before", "stop")).alias("km"),
        )
        .withColumn("day", F.to_date("hour"))
    )
    in_day = Window.partitionBy("employee_id", "day").orderBy("hour")
    joined = hours.withColumn("before", _point_before("last.latitude", "last.longitude", in_day))
    return joined.groupBy("employee_id", "day").agg(
        F.sum("stops").cast("bigint").alias("stops"),
        F.min("first.event_time").alias("first_stop"),
        F.max("last.event_time").alias("last_stop"),
        F.sum(F.coalesce("km", F.lit(0.0)) + F.coalesce(_km("before", "first"), F.lit(0.0))).alias("distance_km"),
    )


def demand_shift(features: DataFrame, start: str, end: str) -> DataFrame:
    """Per neighborhood, whether daily demand from ``start`` to ``end`` differs from the days before.

    ``shift`` is the greatest distance between the two distributions of daily units.
    """
    day, units = F.col("event_date"), F.col("quantity_products")
    recent = day >= F.lit(start).cast("date")
    values = (
        features.where(units.isNotNull() & (day <= F.lit(end).cast("date")))
        .groupBy("neighborhood", "quantity_products")
        .agg(F.count_if(~recent).alias("m"), F.count_if(recent).alias("n"))
    )
    whole = Window.partitionBy("neighborhood")
    up_to = whole.orderBy("quantity_products")
    share = lambda c: F.sum(c).over(up_to) / F.nullif(F.sum(c).over(whole), F.lit(0))
    found = values.withColumn("apart", F.abs(share("m") - share("n"))).groupBy("neighborhood").agg(
        F.sum("m").alias("earlier_days"),
        F.sum("n").alias("recent_days"),
        F.sum(units * F.col("m")).alias("earlier_units"),
        F.sum(units * F.col("n")).alias("recent_units"),
        F.max("apart").alias("shift"),
    )
    m, n = F.col("earlier_days"), F.col("recent_days")
    return found.select(
        "neighborhood",
        "earlier_days",
        "recent_days",
        (F.col("earlier_units") / F.nullif(m, F.lit(0))).alias("earlier_mean"),
        (F.col("recent_units") / F.nullif(n, F.lit(0))).alias("recent_mean"),
        "shift",
        F.when(F.col("shift").isNotNull(), F.col("shift") > SHIFT_LEVEL * F.sqrt((m + n) / F.nullif(m * n, F.lit(0)))).alias("changed"),
    )
