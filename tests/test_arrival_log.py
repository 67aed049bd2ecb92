"""The order log partitioned by arrival day: complete, pruned, and repeatable."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import functions as F

from geodemand.plans import arrival_log, incremental, jobs, profiles
from geodemand.plans.store import Store

from helpers import as_bag


def test_summary_equals_plain_count_and_rerun(spark, data_root):
    tables = f"{data_root}/odd"
    feed = spark.read.parquet(f"{tables}/order_feed.parquet")
    days = defaultdict(list)
    for r in feed.withColumn("day", F.date_format("arrived_at", "yyyy-MM-dd")).collect():
        days[r.day].append(r)
    expected = {
        day: (len(rows), len({r.order_id for r in rows} - {None}), min(r.arrived_at for r in rows), max(r.arrived_at for r in rows))
        for day, rows in days.items()
    }
    for _ in range(2):
        found = jobs.partition_order_log_by_arrival_day(spark, tables).collect()
        assert {str(r.arrival_day): tuple(r)[1:] for r in found} == expected and len(found) == len(expected)


def test_days_keep_all_rows_and_are_read_alone(spark, data_root, tmp_path, monkeypatch):
    monkeypatch.setattr(arrival_log, "ROWS_PER_FILE", 5)
    feed = spark.read.parquet(f"{data_root}/sf0.001/order_feed.parquet")
    path = f"{tmp_path}/log"
    changed = arrival_log.follow(spark, feed, path)
    assert as_bag(arrival_log.read_days(spark, path).select(feed.columns).collect()) == as_bag(feed.collect())
    day = changed[3]
    one = arrival_log.read_days(spark, path, day, day)
    assert {f"arrival_day={day}" in f for f in one.select("_metadata.file_path").distinct().toPandas()["file_path"]} == {True}
    assert "PartitionFilters: [isnotnull(arrival_day" in one._jdf.queryExecution().toString()
    assert arrival_log.follow(spark, feed, path) == []


def test_orders_that_reach_the_log_late_are_merged(spark, data_root, tmp_path):
    """Some orders of a past arrival day are missing from the log on the first run."""
    tables = f"{data_root}/sf0.001"
    feed = spark.read.parquet(f"{tables}/order_feed.parquet")
    customers = spark.read.parquet(f"{tables}/customer_master.parquet")
    late = (F.to_date("arrived_at") == F.lit("2025-06-10").cast("date")) & (F.crc32(F.coalesce("order_id", F.lit("")).cast("binary")) % 2 == 0)
    store = Store(spark, f"{tmp_path}/store")
    finish = lambda stats: profiles.customer_rows(stats, customers, "2025-06-30 23:59:59")
    merge = lambda rows: incremental.upsert_profiles(spark, rows, store, "profiles", "customer_id", "2025-06-01", finish)
    assert feed.where(late).count() > 0
    before = as_bag(merge(feed.where(~late)).collect())
    after = as_bag(merge(feed).collect())
    assert before != after == as_bag(jobs.customer_profiles(spark, tables).collect())
