"""Demand features per located neighborhood and day, and what is derived from them.

The feature table has one row per (neighborhood, order day): units sold, the
weekday (Sunday 1 to Saturday 7), the demand one and two *rows* back and the
mean of those two. A neighborhood name used in several districts is one
series. Windows run per neighborhood over its daily rows, which are already
aggregated, so no window meets raw orders.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geodemand.plans.reports import located

FEATURE_COLUMNS = [
    "neighborhood", "event_date", "quantity_products", "day_number",
    "demand_lag_1", "demand_lag_2", "avg_demand_2d",
]
LAG_COLUMNS = ["demand_lag_1", "demand_lag_2", "avg_demand_2d"]
HOLDOUT_SEED = 666
TEST_FRACTION = 0.2


def daily_demand(zoned: DataFrame) -> DataFrame:
    """Units per located neighborhood and order day (a NULL day is one group)."""
    return (
        zoned.where(located())
        .groupBy("neighborhood", F.col("approved_date").alias("event_date"))
        .agg(F.sum("quantity_products").cast("bigint").alias("quantity_products"))
    )


def _with_raw_lags(daily: DataFrame) -> DataFrame:
    w = Window.partitionBy("neighborhood").orderBy(F.col("event_date").asc_nulls_first())
    return (
        daily.withColumn("_lag1", F.lag("quantity_products", 1).over(w))
        .withColumn("_lag2", F.lag("quantity_products", 2).over(w))
        .withColumn("_avg2", F.avg("quantity_products").over(w.rowsBetween(-2, -1)))
    )


def demand_features(zoned: DataFrame, keep_raw: bool = False) -> DataFrame:
    """The training feature table; missing lags and means read as 0."""
    df = _with_raw_lags(daily_demand(zoned)).select(
        "neighborhood",
        "event_date",
        "quantity_products",
        F.dayofweek("event_date").alias("day_number"),
        F.coalesce("_lag1", F.lit(0)).cast("bigint").alias("demand_lag_1"),
        F.coalesce("_lag2", F.lit(0)).cast("bigint").alias("demand_lag_2"),
        F.coalesce("_avg2", F.lit(0.0)).cast("double").alias("avg_demand_2d"),
        "_lag1",
    )
    return df if keep_raw else df.drop("_lag1")


def demand_features_calendar(zoned: DataFrame, end_date: str) -> DataFrame:
    """Features on a gap-free calendar per neighborhood: lags by day, not by row.

    Each neighborhood runs from its first dated order day to ``end_date``;
    days without orders have 0 units.
    """
    daily = daily_demand(zoned).where(F.col("event_date").isNotNull())
    end = F.to_date(F.lit(end_date))
    span = daily.groupBy("neighborhood").agg(F.min("event_date").alias("first_day"))
    days = span.where(F.col("first_day") <= end).select(
        "neighborhood", F.explode(F.sequence("first_day", end)).alias("event_date")
    )
    full = days.join(daily, ["neighborhood", "event_date"], "left")
    w = Window.partitionBy("neighborhood").orderBy("event_date")
    units = F.coalesce(F.col("quantity_products"), F.lit(0)).cast("bigint")
    return (
        full.withColumn("quantity_products", units)
        .select(
            "neighborhood",
            "event_date",
            "quantity_products",
            F.dayofweek("event_date").alias("day_number"),
            F.coalesce(F.lag("quantity_products", 1).over(w), F.lit(0)).cast("bigint").alias("demand_lag_1"),
            F.coalesce(F.lag("quantity_products", 2).over(w), F.lit(0)).cast("bigint").alias("demand_lag_2"),
            F.coalesce(F.avg("quantity_products").over(w.rowsBetween(-2, -1)), F.lit(0.0))
            .cast("double")
            .alias("avg_demand_2d"),
        )
    )


def next_day_number(as_of: str) -> int:
    """Tomorrow's weekday after ``as_of``, Sunday 1 to Saturday 7."""
    day = dt.datetime.fromisoformat(as_of).date() + dt.timedelta(days=1)
    return (day.isoweekday() % 7) + 1


def _latest_rows(features: DataFrame) -> DataFrame:
    """Each neighborhood's row with the greatest date (the NULL-date row only if alone)."""
    fields = [c for c in features.columns if c != "neighborhood"]
    latest = features.groupBy("neighborhood").agg(
        F.max(
            F.struct(F.col("event_date").isNotNull().alias("_dated"), *[F.col(c) for c in fields])
        ).alias("m")
    )
    return latest.select("neighborhood", *[F.col(f"m.{c}").alias(c) for c in fields])


def next_day_features(features: DataFrame, as_of: str, shift_lags: bool = False) -> DataFrame:
    """Tomorrow's scoring row per neighborhood.

    By default the latest row's lags are kept unchanged, so the latest day's own
    demand is not an input. With ``shift_lags`` the lags advance one row: the
    latest demand becomes lag one and the mean covers the latest two days.
    """
    tomorrow = F.lit(next_day_number(as_of)).cast("int").alias("day_number")
    latest = _latest_rows(features)
    if not shift_lags:
        return latest.select("neighborhood", tomorrow, *LAG_COLUMNS)
    q, prev = F.col("quantity_products"), F.col("_lag1")
    n = F.when(q.isNotNull(), 1).otherwise(0) + F.when(prev.isNotNull(), 1).otherwise(0)
    total = F.coalesce(q, F.lit(0)) + F.coalesce(prev, F.lit(0))
    return latest.select(
        "neighborhood",
        tomorrow,
        F.coalesce(q, F.lit(0)).cast("bigint").alias("demand_lag_1"),
        F.col("demand_lag_1").cast("bigint").alias("demand_lag_2"),
        F.when(n > 0, total / n).otherwise(F.lit(0.0)).cast("double").alias("avg_demand_2d"),
    )


def category_indexes(features: DataFrame) -> DataFrame:
    """Index of each neighborhood and weekday by falling frequency, ties by value.

    One row per distinct non-NULL value; the window runs over distinct values
    only (bounded by the zone table and the seven weekdays).
    """
    def index(feature: str, value: F.Column) -> DataFrame:
        counts = (
            features.select(value.alias("value"))
            .where(F.col("value").isNotNull())
            .groupBy("value")
            .count()
        )
        w = Window.orderBy(F.col("count").desc(), F.col("value").asc())
        return counts.select(
            F.lit(feature).alias("feature"),
            "value",
            F.col("count").alias("frequency"),
            (F.row_number().over(w) - 1).cast("int").alias("idx"),
        )

    return index("neighborhood", F.col("neighborhood")).unionByName(
        index("day_number", F.col("day_number").cast("string"))
    )


def with_holdout_side(
    features: DataFrame, seed: int = HOLDOUT_SEED, test_fraction: float = TEST_FRACTION, name: str = "side"
) -> DataFrame:
    """``features`` with 'test' or 'train' in column ``name``, from a seeded hash of the row's key.

    The same rows always land on the same sides, whatever their order or
    partitioning. The row with the greatest hash always trains and the one with
    the least always tests, so neither side of a small table is empty.
    """
    h = F.xxhash64(F.lit(seed), F.col("neighborhood"), F.col("event_date"))
    u = F.pmod(h, F.lit(1_000_000)) / F.lit(1_000_000.0)
    ends = features.agg(F.min(u).alias("least"), F.max(u).alias("greatest")).first()
    tested = ((u < F.lit(test_fraction)) | (u == F.lit(ends["least"]))) & (u < F.lit(ends["greatest"]))
    return features.withColumn(name, F.when(tested, "test").otherwise("train"))


def holdout_split(features: DataFrame, seed: int = HOLDOUT_SEED) -> DataFrame:
    return with_holdout_side(features, seed).select("neighborhood", "event_date", "side")


def regression_metrics(scored: DataFrame, prediction: str, label: str) -> DataFrame:
    """rows, rmse, mae and r2 of ``prediction`` against non-NULL ``label``, in one pass."""
    df = scored.where(F.col(label).isNotNull()).select(
        F.col(prediction).cast("double").alias("p"), F.col(label).cast("double").alias("y")
    )
    agg = df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum((F.col("p") - F.col("y")) ** 2).alias("sse"),
        F.sum(F.abs(F.col("p") - F.col("y"))).alias("sae"),
        F.sum("y").alias("sy"),
        F.sum(F.col("y") ** 2).alias("syy"),
        F.min("y").alias("ymin"),
        F.max("y").alias("ymax"),
    )
    # Total sum of squares from moments; exactly 0 (r2 NULL) when all labels are equal.
    sst = F.when(F.col("ymin") == F.col("ymax"), F.lit(0.0)).otherwise(
        F.col("syy") - F.col("sy") * F.col("sy") / F.col("rows")
    )
    return agg.select(
        F.col("rows").cast("bigint").alias("rows"),
        F.sqrt(F.col("sse") / F.col("rows")).alias("rmse"),
        (F.col("sae") / F.col("rows")).alias("mae"),
        F.when(sst > 0, 1 - F.col("sse") / sst).alias("r2"),
    )


def baseline_forecast_metrics(features: DataFrame) -> DataFrame:
    """Error of the naive forecast (mean of the two previous rows)."""
    return regression_metrics(features, "avg_demand_2d", "quantity_products")


def recursive_week_forecast(features: DataFrame, as_of: str, horizon: int = 7) -> DataFrame:
    """Roll the two-row mean forward ``horizon`` days per neighborhood.

    Step 1 averages the latest two dated days (or takes the latest alone);
    each later step averages the two previous values of the chain.
    """
    dated = features.where(F.col("event_date").isNotNull())
    w = Window.partitionBy("neighborhood").orderBy(F.col("event_date").desc())
    last_two = dated.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= 2)
    pair = last_two.groupBy("neighborhood").agg(
        F.max(F.when(F.col("_rn") == 1, F.coalesce("quantity_products", F.lit(0)))).alias("b"),
        F.max(F.when(F.col("_rn") == 2, F.coalesce("quantity_products", F.lit(0)))).alias("a"),
        F.max(F.when(F.col("_rn") == 2, F.lit(1)).otherwise(F.lit(0))).alias("has_a"),
    )
    start = dt.datetime.fromisoformat(as_of).date() + dt.timedelta(days=1)
    # The chain as an array: [b, step1, step2, ...]; each step averages the two before it.
    chain = F.expr(
        f"aggregate(sequence(1, {horizon}), array(cast(b AS double)), (acc, i) -> "
        "concat(acc, array(CASE WHEN i = 1 AND has_a = 0 THEN acc[0] "
        "WHEN i = 1 THEN (a + acc[0]) / 2 "
        "ELSE (acc[i - 2] + acc[i - 1]) / 2 END)))"
    )
    return pair.select("neighborhood", F.posexplode(chain).alias("step", "forecast")).where(
        F.col("step") >= 1
    ).select(
        "neighborhood",
        F.date_add(F.lit(start.isoformat()).cast("date"), F.col("step") - 1).alias("forecast_date"),
        F.col("step").cast("int"),
        F.col("forecast").cast("double"),
    )
