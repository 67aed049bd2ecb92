"""The scheduled refresh: every step runs, and reports equal the standalone jobs on the same orders."""

from __future__ import annotations

from pyspark.sql import functions as F

from geodemand.functions.expressions import parse_event_time
from geodemand.plans import jobs, reports
from geodemand.plans.orders import orders_from_enriched
from geodemand.plans.store import store_for

from helpers import as_bag


def test_full_refresh(spark, data_root):
    tables_dir = f"{data_root}/sf0.001"
    steps = jobs.scheduled_full_refresh(spark, tables_dir).orderBy("step").collect()
    assert [r["job"] for r in steps][:3] == [
        "ingest_landing_orders", "merge_landing_into_order_log", "enrich_order_log"]
    assert all(r["row_count"] > 0 for r in steps)
    store = store_for(spark, tables_dir)
    log = spark.read.parquet(jobs.order_log(spark, tables_dir))
    silver = spark.read.parquet(store.path("silver_orders")).drop("batch_id")
    # The enriched table holds each order id of the grown log exactly once.
    assert silver.count() == log.select("order_id").distinct().count()
    expected = reports.daily_operations(orders_from_enriched(silver))
    got = store.read("gold_performance_operation")
    assert as_bag(got.collect()) == as_bag(expected.collect())
    assert store.read("gold_demand_prediction").where(F.col("prediction").isNull()).count() == 0


def test_times_of_enriched_orders_are_not_parsed_again(spark):
    # Order times made up for the test; the last four are not valid.
    dates = ["01/02/2025 03:04:05", "29/02/2024 23:59:59", "31/12/1899 00:00:00", "31/02/2025 10:00:00",
             "2025-02-01 10:00:00", " 01/02/2025 03:04:05", None]
    kept = spark.createDataFrame([(str(i), d) for i, d in enumerate(dates)], "order_id STRING, date STRING")
    t = parse_event_time("date")
    parts = {"year": F.year, "month": F.month, "day": F.dayofmonth, "hour": F.hour, "minute": F.minute, "second": F.second}
    enriched = kept.select("order_id", F.col("date").alias("event_date"), *[f(t).alias(f"event_{n}") for n, f in parts.items()])
    enriched = enriched.localCheckpoint()
    orders = orders_from_enriched(enriched)
    expected = kept.select("order_id", "date", t.alias("event_time"), F.to_date(t).alias("approved_date"))
    assert as_bag(orders.select(expected.columns).collect()) == as_bag(expected.collect())
    assert orders.schema["event_time"].dataType == expected.schema["event_time"].dataType
    plan = orders._jdf.queryExecution().optimizedPlan().toString()
    assert "RLIKE" not in plan and "gettimestamp" not in plan
