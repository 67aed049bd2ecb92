"""Daily merges equal a full recompute, whether days land one at a time or all at once."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from geodemand.functions.expressions import parse_event_time
from geodemand.plans import incremental, jobs, profiles, reports
from geodemand.plans.enrich import with_zone
from geodemand.plans.orders import timed_orders, zoned_orders
from geodemand.plans.store import Store

from helpers import as_bag

AS_OF = "2025-06-30 23:59:59"
CUTOFF = "2025-06-01"


@pytest.fixture(scope="module")
def tables_dir(data_root):
    return f"{data_root}/sf0.001"


def full_customers(spark, feed, tables_dir):
    timed = timed_orders(feed, ["order_id", "customer_id", "quantity_products"])
    return profiles.customer_profiles(timed, spark.read.parquet(f"{tables_dir}/customer_master.parquet"), AS_OF)


def test_customer_upsert_day_by_day_equals_full(spark, tables_dir):
    feed = spark.read.parquet(f"{tables_dir}/order_feed.parquet")
    customers = spark.read.parquet(f"{tables_dir}/customer_master.parquet")
    store = Store(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    days = [r["d"] for r in feed.select(F.to_date("arrived_at").alias("d")).distinct()
            .where(F.col("d") >= F.lit(CUTOFF).cast("date")).orderBy("d").collect()]
    # The log grows one arrival day at a time; each run merges the new day.
    for d in days[:3]:
        grown = feed.where(F.to_date("arrived_at") <= F.lit(d))
        incremental.upsert_profiles(
            spark, grown, store, "profiles", "customer_id", CUTOFF,
            lambda s: profiles.customer_rows(s, customers, AS_OF))
    got = incremental.upsert_profiles(
        spark, feed, store, "profiles", "customer_id", CUTOFF,
        lambda s: profiles.customer_rows(s, customers, AS_OF))
    first = as_bag(got.collect())
    assert first == as_bag(full_customers(spark, feed, tables_dir).collect())
    again = incremental.upsert_profiles(
        spark, feed, store, "profiles", "customer_id", CUTOFF,
        lambda s: profiles.customer_rows(s, customers, AS_OF))
    assert as_bag(again.collect()) == first


def test_employee_upsert_equals_full(spark, tables_dir):
    got = jobs.upsert_employee_profiles(spark, tables_dir)
    assert as_bag(got.collect()) == as_bag(jobs.employee_profiles(spark, tables_dir).collect())


def test_daily_refresh_equals_full_and_rewrites_only_touched_days(spark, tables_dir):
    feed = spark.read.parquet(f"{tables_dir}/order_feed.parquet")
    index = jobs.zones_index(spark, tables_dir)
    store = Store(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    first = F.to_date("arrived_at") < F.lit("2025-06-10").cast("date")
    incremental.refresh_daily_reports(spark, feed.where(first), store, "daily", CUTOFF,
                                      lambda n: with_zone(n, index))
    report = store.path("daily/report")
    before = {d: sorted(os.listdir(f"{report}/{d}")) for d in os.listdir(report) if d.startswith("approved_date=")}
    got = incremental.refresh_daily_reports(spark, feed, store, "daily", CUTOFF,
                                            lambda n: with_zone(n, index))
    zoned = zoned_orders(feed, index, ["order_id", "quantity_products"])
    expected = reports.daily_reports(zoned).select(*incremental.REPORT_COLUMNS)
    assert as_bag(got.collect()) == as_bag(expected.collect())
    # Order days no late order touched keep their partition files unchanged.
    late = feed.where(~first)
    touched = {f"approved_date={r['d'] or '__HIVE_DEFAULT_PARTITION__'}"
               for r in late.select(F.to_date(parse_event_time("date")).alias("d")).distinct().collect()}
    untouched = [d for d in before if d not in touched]
    assert untouched, "the late files should leave some order days untouched"
    for d in untouched:
        assert sorted(os.listdir(f"{report}/{d}")) == before[d]


def test_orders_landing_after_their_days_run_are_merged(spark, tables_dir):
    """The log is merged in the middle of an arrival day, then again with the rest of that day."""
    feed = spark.read.parquet(f"{tables_dir}/order_feed.parquet")
    customers = spark.read.parquet(f"{tables_dir}/customer_master.parquet")
    employees = spark.read.parquet(f"{tables_dir}/employee_master.parquet")
    index = jobs.zones_index(spark, tables_dir)
    store = Store(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    day = (
        feed.where(F.col("arrived_at") >= F.lit("2025-06-05").cast("timestamp"))
        .groupBy(F.to_date("arrived_at").alias("day")).agg(F.max("arrived_at").alias("last"), F.min("arrived_at").alias("first"))
        .where("first < last").orderBy("day").first()
    )
    morning = F.col("arrived_at") < F.lit(day["last"])
    whole_day = F.to_date("arrived_at") <= F.lit(day["day"])
    for log in (feed.where(morning), feed.where(whole_day), feed):
        by_customer = incremental.upsert_profiles(
            spark, log, store, "customers", "customer_id", CUTOFF, lambda s: profiles.customer_rows(s, customers, AS_OF))
        by_employee = incremental.upsert_profiles(
            spark, log, store, "employees", "employee_id", CUTOFF, lambda s: profiles.employee_rows(s, employees, AS_OF))
        daily = incremental.refresh_daily_reports(spark, log, store, "daily", CUTOFF, lambda n: with_zone(n, index))
    assert as_bag(by_customer.collect()) == as_bag(full_customers(spark, feed, tables_dir).collect())
    timed = timed_orders(feed, ["order_id", "employee_id", "quantity_products"])
    assert as_bag(by_employee.collect()) == as_bag(profiles.employee_profiles(timed, employees, AS_OF).collect())
    zoned = zoned_orders(feed, index, ["order_id", "quantity_products"])
    assert as_bag(daily.collect()) == as_bag(reports.daily_reports(zoned).select(*incremental.REPORT_COLUMNS).collect())


def test_merging_an_empty_log_gives_empty_tables(spark, tables_dir):
    feed = spark.read.parquet(f"{tables_dir}/order_feed.parquet").limit(0)
    store = Store(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    daily = incremental.refresh_daily_reports(spark, feed, store, "daily", CUTOFF, lambda n: n)
    assert daily.columns == incremental.REPORT_COLUMNS and daily.count() == 0
