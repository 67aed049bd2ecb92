"""The order log by UTC arrival day: one folder a day, rewritten or merged day by day.

A job that follows the log reads only the folders of the days it needs. Days
are replaced whole (dynamic partition overwrite), so a repeated run leaves no
row twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from geodemand.sources.tables import read_if_written

DAY = "arrival_day"
#: Rows of one file; a day with more gets several.
ROWS_PER_FILE = 5_000_000


def arrival_day() -> Column:
    """UTC date of ``arrived_at``, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros("arrived_at") / 86_400_000_000).cast("int"))


def write_days(rows: DataFrame, path: str, all_days: bool = False) -> None:
    """Replace the days that ``rows`` arrived on, or ``all_days``; the rows must be all that those days have.

    A day is split over as many files as its rows need, so a busy day does not
    go through one task. Rows without a column ``arrived_at`` share one day.
    """
    dated = rows.withColumn(DAY, arrival_day() if "arrived_at" in rows.columns else F.lit(None).cast("date"))
    files = dated.groupBy(DAY).agg(F.ceil(F.count(F.lit(1)) / ROWS_PER_FILE).alias("_files"))
    files = files.withColumnRenamed(DAY, "_day")
    (
        dated.join(F.broadcast(files), F.col(DAY).eqNullSafe(F.col("_day")))
        .drop("_day")
        .withColumn("_part", F.pmod(F.xxhash64(*rows.columns), F.col("_files")))
        .repartition(DAY, "_part")
        .drop("_files", "_part")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static" if all_days else "dynamic")
        .partitionBy(DAY)
        .parquet(path)
    )


def read_days(spark: SparkSession, path: str, first: str | None = None, last: str | None = None) -> DataFrame:
    """The log's rows, or those of the days from ``first`` to ``last``: only their folders are read."""
    log = spark.read.parquet(path)
    for bound, keep in ((first, F.col(DAY) >= F.lit(first).cast("date")), (last, F.col(DAY) <= F.lit(last).cast("date"))):
        log = log if bound is None else log.where(keep)
    return log


def follow(spark: SparkSession, feed: DataFrame, path: str) -> list[str]:
    """Bring the partitioned log up to date with ``feed`` and return the days that changed, in order.

    A day is rewritten if its number of rows has changed, also a past one that
    got orders late.
    """
    count = F.count(F.lit(1)).alias("n")
    now = feed.groupBy(arrival_day().alias(DAY)).agg(count)
    written = read_if_written(spark, path)
    if written is not None:
        before = written.groupBy(DAY).agg(count.alias("had"))
        now = now.join(before, DAY, "left").where("had IS NULL OR had <> n")
    changed = [r[DAY] for r in now.orderBy(DAY).collect()]
    if changed:
        write_days(feed.where(arrival_day().isin(changed)), path)
    return [day.isoformat() for day in changed]


def day_summary(log: DataFrame) -> DataFrame:
    """Rows, distinct order ids and the span of arrivals of each day."""
    per_id = log.groupBy(DAY, "order_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("arrived_at").alias("first"), F.max("arrived_at").alias("last")
    )
    return per_id.groupBy(DAY).agg(
        F.sum("n").alias("row_count"),
        F.count("order_id").alias("order_ids"),
        F.min("first").alias("first_arrival"),
        F.max("last").alias("last_arrival"),
    )
