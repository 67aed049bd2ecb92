"""Daily incremental merges: profiles and daily reports kept current as orders land.

The first run loads the order log rows that arrived before a cut-off and then
merges the later ones. Every further run reads those arrival days whose number
of rows has changed since, also past ones: orders may reach the log long after
they arrived. On a log partitioned by arrival day it reads only their folders.
A run's *new orders* are the earliest copy per order id, minus the ids earlier
runs took (NULL counts as one id), so a late copy of a counted order, or a day
read twice, changes nothing. Missed days are merged in one pass: the earliest
copy of an id is the one its own day would have taken.

Runs are numbered, and each writes only its own folders, with overwrite:

* ``new_orders`` - the new orders of the latest run;
* ``seen_ids/merge_run=R`` - the ids run R took;
* profile snapshots ``stats/merge_run=R`` - the previous snapshot plus the
  run's per-id figures, one row per id;
* daily report deltas ``deltas/merge_run=R`` and, from them, only the
  ``approved_date`` partitions the run's new orders touch (dynamic partition
  overwrite);
* ``runs/merge_run=R`` - the rows read of each arrival day, written last.

A run that fails leaves no ``runs`` entry; the next one takes its number and
replaces what it wrote.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geodemand.functions.expressions import parse_event_time, ratio_half_up
from geodemand.operators.dedup import kept_orders
from geodemand.plans.arrival_log import DAY, arrival_day
from geodemand.plans.store import Store
from geodemand.sources.tables import read_if_written

RUN = "merge_run"


class DailyMerge:
    """Bookkeeping of one incremental table: numbered runs and the ids they took."""

    def __init__(self, spark: SparkSession, store: Store, name: str, cutoff: str):
        self.spark = spark
        self.store = store
        self.name = name
        self.cutoff = cutoff

    def path(self, part: str, run: int | None = None) -> str:
        folder = self.store.path(f"{self.name}/{part}")
        return folder if run is None else f"{folder}/{RUN}={run}"

    def last_run(self) -> int:
        """Number of the last finished run; 0 if there is none."""
        runs = read_if_written(self.spark, self.path("runs"))
        return 0 if runs is None else runs.agg(F.max(RUN)).first()[0]

    def _due(self, feed: DataFrame) -> list[list[dt.date]]:
        """The arrival days to read, for each run that is due."""
        now = feed.groupBy(DAY).agg(F.count(F.lit(1)).alias("n"))
        done = self.last_run()
        if done:
            before = self.spark.read.parquet(self.path("runs", done)).withColumnRenamed("n", "had")
            now = now.join(before, DAY, "left").where("had IS NULL OR had <> n")
        days = [r[DAY] for r in now.orderBy(DAY).collect()]
        if done:
            return [days]
        start = dt.date.fromisoformat(self.cutoff)
        return [[d for d in days if d < start], [d for d in days if d >= start]]

    def new_orders(self, feed: DataFrame, columns: list[str]) -> Iterator[tuple[int, DataFrame]]:
        """The number and new orders of each run that is due; a run ends when the next is asked for."""
        if DAY not in feed.columns:
            feed = feed.withColumn(DAY, arrival_day())
        for days in self._due(feed):
            if not days:
                continue
            done = self.last_run()
            run = done + 1
            rows = feed.where(F.col(DAY).isin(days))
            kept = kept_orders(rows, ["order_id", *columns])
            if done:
                seen = self.spark.read.parquet(self.path("seen_ids")).where(F.col(RUN) <= done)
                kept = kept.join(seen, kept["order_id"].eqNullSafe(seen["order_id"]), "left_anti")
            new = self.store.overwrite(kept, f"{self.name}/new_orders")
            if new.isEmpty():
                continue
            new.select("order_id").write.mode("overwrite").parquet(self.path("seen_ids", run))
            yield run, new
            read = rows.groupBy(DAY).agg(F.count(F.lit(1)).alias("n"))
            if done:
                read = read.union(self.spark.read.parquet(self.path("runs", done)).where(~F.col(DAY).isin(days)))
            read.write.mode("overwrite").parquet(self.path("runs", run))


# --- profiles ---------------------------------------------------------------------


def id_stats(new: DataFrame, id_column: str) -> DataFrame:
    """Per named master id: figures of the given orders (see ``profiles.order_stats``)."""
    from geodemand.plans.profiles import order_stats

    return order_stats(new.withColumn("event_time", parse_event_time("date")), id_column)


def combine_stats(old: DataFrame, new: DataFrame) -> DataFrame:
    """Fold new per-id figures into old ones: least/greatest, sums with NULLs ignored."""
    o, n = old.alias("o"), new.alias("n")

    def add(c: str) -> F.Column:
        a, b = F.col(f"o.{c}"), F.col(f"n.{c}")
        return F.when(a.isNull() & b.isNull(), F.lit(None)).otherwise(
            F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))
        )

    return o.join(n, F.col("o._id") == F.col("n._id"), "full_outer").select(
        F.coalesce("o._id", "n._id").alias("_id"),
        F.least("o.first_time", "n.first_time").alias("first_time"),
        F.greatest("o.last_time", "n.last_time").alias("last_time"),
        add("total_orders").cast("bigint").alias("total_orders"),
        add("total_products").cast("bigint").alias("total_products"),
        F.least("o.min_quantity_sold", "n.min_quantity_sold").alias("min_quantity_sold"),
        F.greatest("o.max_quantity_sold", "n.max_quantity_sold").alias("max_quantity_sold"),
    )


def upsert_profiles(
    spark: SparkSession,
    feed: DataFrame,
    store: Store,
    name: str,
    id_column: str,
    cutoff: str,
    finish: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Merge newly landed orders into per-id figures; return the profile table.

    ``finish`` turns per-id figures (``_id`` and the six figures) into profile rows.
    """
    merge = DailyMerge(spark, store, f"{name}_merge_state", cutoff)
    for run, new in merge.new_orders(feed, [id_column, "quantity_products", "date"]):
        stats = id_stats(new, id_column)
        if run > 1:
            stats = combine_stats(spark.read.parquet(merge.path("stats", run - 1)), stats)
        stats.write.mode("overwrite").parquet(merge.path("stats", run))
    last = merge.last_run()
    stats = spark.read.parquet(merge.path("stats", last)) if last else spark.createDataFrame([], STATS_SCHEMA)
    return store.overwrite(finish(stats), name)


STATS_SCHEMA = (
    "_id BIGINT, first_time TIMESTAMP, last_time TIMESTAMP, total_orders BIGINT, "
    "total_products BIGINT, min_quantity_sold INT, max_quantity_sold INT"
)


# --- daily reports ------------------------------------------------------------------


def daily_deltas(new_zoned: DataFrame) -> DataFrame:
    from geodemand.plans.reports import unresolved

    return new_zoned.groupBy(F.to_date(parse_event_time("date")).alias("approved_date")).agg(
        F.count("order_id").alias("total_orders"),
        F.sum("quantity_products").cast("bigint").alias("total_products"),
        F.count_if(F.col("order_id").isNotNull() & unresolved()).alias("error_orders"),
    )


def daily_report_rows(deltas: DataFrame) -> DataFrame:
    agg = deltas.groupBy("approved_date").agg(
        F.sum("total_orders").cast("bigint").alias("total_orders"),
        F.sum("total_products").cast("bigint").alias("total_products"),
        F.sum("error_orders").cast("bigint").alias("_errors"),
    )
    errors = F.when(F.col("approved_date").isNull(), F.lit(0).cast("bigint")).otherwise(F.col("_errors"))
    return agg.select(
        "approved_date",
        "total_orders",
        "total_products",
        ratio_half_up("total_products", "total_orders", 2).alias("avg_products_per_order"),
        errors.alias("total_error_orders"),
    ).withColumn(
        "percent_errors", F.coalesce(ratio_half_up("total_error_orders", "total_orders", 3), F.lit(0.0))
    )


REPORT_SCHEMA = (
    "approved_date DATE, total_orders BIGINT, total_products BIGINT, avg_products_per_order DOUBLE, "
    "total_error_orders BIGINT, percent_errors DOUBLE"
)
REPORT_COLUMNS = [field.split()[0] for field in REPORT_SCHEMA.split(", ")]


def refresh_daily_reports(
    spark: SparkSession,
    feed: DataFrame,
    store: Store,
    name: str,
    cutoff: str,
    zone: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Keep the daily report current, rewriting only the order days new orders touch.

    ``zone`` adds district and neighborhood to new orders.
    """
    merge = DailyMerge(spark, store, name, cutoff)
    for run, new in merge.new_orders(feed, ["quantity_products", "date", "latitude", "longitude"]):
        daily_deltas(zone(new)).write.mode("overwrite").parquet(merge.path("deltas", run))
        deltas = spark.read.parquet(merge.path("deltas")).where(F.col(RUN) <= run)
        touched = deltas.where(F.col(RUN) == run).select("approved_date")
        # Only the touched order days are recomputed and rewritten, one file each.
        fresh = daily_report_rows(
            deltas.join(touched, deltas["approved_date"].eqNullSafe(touched["approved_date"]), "left_semi")
        )
        (
            fresh.repartition("approved_date").write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("approved_date")
            .parquet(merge.path("report"))
        )
    report = read_if_written(spark, merge.path("report"))
    return spark.createDataFrame([], REPORT_SCHEMA) if report is None else report.select(*REPORT_COLUMNS)
