"""Landing files: line parsing, inventory, reconciliation and merge into the log."""

from __future__ import annotations

import datetime as dt
import math

T0 = dt.datetime(2025, 6, 20, 12, 0, 0)


def files_df(spark, files):
    return spark.createDataFrame(files, "file_name STRING, arrived_at TIMESTAMP, body STRING")


def test_quarantine_matches_pandas_rules(spark, data_root):
    import re

    import pandas as pd

    from geodemand.plans import jobs

    tables_dir = f"{data_root}/odd"
    got = {r["file_name"]: (r["status"], r["reason"])
           for r in jobs.quarantine_bad_orders(spark, tables_dir).collect()}
    in_area = {r["order_id"] for r in jobs.orders_within_service_area(spark, tables_dir).collect()}
    feed = spark.read.parquet(f"{tables_dir}/order_feed.parquet").toPandas()
    files = feed.drop_duplicates("file_name")
    ranked = files[files["order_id"].notna()].sort_values(["arrived_at", "file_name"])
    earliest = set(ranked.drop_duplicates("order_id")["file_name"])
    shape = re.compile(r"^[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}$")
    digits = re.compile(r"^[0-9]+$")

    def good_date(v):
        if not isinstance(v, str) or not shape.match(v):
            return False
        try:
            dt.datetime.strptime(v, "%d/%m/%Y %H:%M:%S")
            return True
        except ValueError:
            return False

    def reason(r):
        if r["order_id"] is None or (isinstance(r["order_id"], float) and math.isnan(r["order_id"])):
            return "missing_order_id"
        if r["file_name"] not in earliest:
            return "duplicate_order"
        if not good_date(r["date"]):
            return "bad_date"
        if pd.isna(r["quantity_products"]) or r["quantity_products"] < 1:
            return "bad_quantity"
        ids = [r["customer_id"], r["employee_id"]]
        if any(not isinstance(i, str) or not digits.match(i) for i in ids):
            return "bad_id"
        if pd.isna(r["latitude"]) or pd.isna(r["longitude"]):
            return "no_point"
        if r["order_id"] not in in_area:
            return "outside_city"
        return None

    expected = {r["file_name"]: (("clean", None) if reason(r) is None else ("quarantined", reason(r)))
                for _, r in files.iterrows()}
    assert got == expected


def test_quarantine_gathers_landing_files_once(spark):
    from geodemand.plans import areas, quality
    from helpers import wkb_polygon

    outline = spark.createDataFrame([("a", bytearray(wkb_polygon([[(0, 0), (4, 0), (4, 4), (0, 4)]])))], "dptompio STRING, geometry BINARY")
    # Made-up orders: (id, file, minute of arrival); f1 is listed twice, f3 and f2 arrive together, two files have no id.
    landed = [("a", "f1", 1), ("a", "f1", 1), ("a", "f0", 2), ("b", "f3", 1), ("b", "f2", 1), (None, "f4", 1), (None, "f5", 1)]
    feed = spark.createDataFrame(
        [(i, "1", "2", 3.0, "01/03/2025 08:00:00", 1.0, 1.0, f, T0 + dt.timedelta(minutes=m)) for i, f, m in landed],
        "order_id STRING, customer_id STRING, employee_id STRING, quantity_products DOUBLE, date STRING, "
        "latitude DOUBLE, longitude DOUBLE, file_name STRING, arrived_at TIMESTAMP",
    )
    routed = quality.quarantine_decisions(feed, areas.service_index(outline))
    repeat, missing = ("quarantined", "duplicate_order"), ("quarantined", "missing_order_id")
    assert sorted((r["file_name"], (r["status"], r["reason"])) for r in routed.collect()) == [
        ("f0", repeat), ("f1", ("clean", None)), ("f2", ("clean", None)), ("f3", repeat), ("f4", missing), ("f5", missing)]
    assert routed._jdf.queryExecution().optimizedPlan().toString().count("Aggregate [file_name#") == 1
    assert quality.quarantine_decisions(feed.limit(0), areas.service_index(outline)).isEmpty()
