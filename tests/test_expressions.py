"""Column expressions and small reports on rows the tests build."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from geodemand.functions.expressions import id_value, parse_event_time, partition_label, ratio_half_up
from geodemand.operators.dedup import kept_orders
from geodemand.operators.quantiles import exact_percentiles, quartile_band
from geodemand.plans import reports


def test_strict_day_first_time(spark):
    rows = [
        ("07/01/2024 14:05:09", dt.datetime(2024, 1, 7, 14, 5, 9)),
        ("31/02/2024 00:00:00", None),          # impossible day
        ("2024-01-07 14:05:09", None),          # ISO form
        (" 07/01/2024 14:05:09", None),         # leading space
        ("07/01/2024  14:05:09", None),         # doubled space
        ("07/01/2024 14:05:09.120", None),      # milliseconds
        ("7/1/2024 14:05:09", None),            # single digits
        ("12/31/2024 10:00:00", None),          # month first, month 31
        ("24/12/2024 24:00:00", None),          # hour 24
        (None, None),
    ]
    df = spark.createDataFrame([(r[0],) for r in rows], "d STRING")
    got = [r["t"] for r in df.select(parse_event_time("d").alias("t")).collect()]
    assert got == [r[1] for r in rows]
    label = df.limit(1).select(partition_label(parse_event_time("d")).alias("p")).first()["p"]
    assert label == "07012024"


def test_id_value_names_only_digit_text(spark):
    ids = ["17", "0017", "17.0", "E-17", "", None, "0", "99999999999999999999999", " 17"]
    df = spark.createDataFrame([(i,) for i in ids], "i STRING")
    got = [r["v"] for r in df.select(id_value("i").alias("v")).collect()]
    assert got == [17, 17, None, None, None, None, 0, None, None]


def test_ratio_half_up_on_exact_quotient(spark):
    df = spark.createDataFrame([(23, 40), (1, 8), (2, 3), (5, 0), (None, 3)], "a BIGINT, b BIGINT")
    got = [r["r"] for r in df.select(ratio_half_up("a", "b", 2).alias("r")).collect()]
    assert got == [0.58, 0.13, 0.67, None, None]


def test_kept_copy_is_earliest_arrival_then_file_name(spark):
    t0 = dt.datetime(2025, 1, 1, 10, 0, 0)
    rows = [
        ("a", 5, t0 + dt.timedelta(hours=1), "f2"),
        ("a", 1, t0, "f9"),
        ("a", 2, t0, "f3"),          # same arrival, smaller file name: kept
        ("b", 7, t0, "f1"),
        ("b", 7, t0, "f1"),          # exact repeat
        (None, 3, t0 + dt.timedelta(hours=2), "f5"),
        (None, 4, t0 + dt.timedelta(hours=1), "f6"),   # NULL ids are one id
    ]
    feed = spark.createDataFrame(rows, "order_id STRING, quantity_products INT, arrived_at TIMESTAMP, file_name STRING")
    got = {r["order_id"]: (r["quantity_products"], r["file_name"])
           for r in kept_orders(feed, ["order_id", "quantity_products"], keep_arrival=True).collect()}
    assert got == {"a": (2, "f3"), "b": (7, "f1"), None: (4, "f6")}


def test_quartiles_and_bands(spark):
    df = spark.createDataFrame([(i,) for i in range(1, 9)], "t BIGINT")
    cuts = exact_percentiles(df, "t", [0.25, 0.5, 0.75])
    assert cuts == [2, 4, 6]
    bands = [r["b"] for r in df.orderBy("t").select(quartile_band("t", cuts).alias("b")).collect()]
    assert bands == [4, 4, 3, 3, 2, 2, 1, 1]
    same = spark.createDataFrame([(5,)] * 6, "t BIGINT")
    c = exact_percentiles(same, "t", [0.25, 0.5, 0.75])
    assert {r["b"] for r in same.select(quartile_band("t", c).alias("b")).collect()} == {4}


@pytest.mark.parametrize("n", [1, 3, 10, 37])
def test_exact_percentiles_equal_sorted_rank(spark, n):
    values = [(i * 7919) % 101 for i in range(n)]
    df = spark.createDataFrame([(v,) for v in values], "t BIGINT")
    s = sorted(values)
    expected = [s[max(1, -(-int(p * 100) * n // 100)) - 1] for p in (0.25, 0.5, 0.75)]
    assert exact_percentiles(df, "t", [0.25, 0.5, 0.75]) == expected


def test_commission_and_performance_order(spark):
    kept = spark.createDataFrame(
        [("1", 100), ("2", 50), ("2", 50), ("x", 20), (None, 1)],
        "employee_id STRING, quantity_products INT",
    )
    staff = spark.createDataFrame(
        [(1, "Ana", 0.05), (2, "Luis", None)], "employee_id BIGINT, name STRING, comission DOUBLE"
    )
    rows = reports.employee_performance(kept, staff).collect()
    got = {r["employee_id"]: (r["total_products"], r["performance_quartile"], r["commission_amount"]) for r in rows}
    # Totals 1, 20, 100, 100: cut-offs 1, 20, 100, so 100 is above q2 only.
    assert got["1"] == (100, 2, 10000.0)
    assert got["2"][2] is None and got["x"][2] is None
    assert [r["performance_quartile"] for r in rows] == sorted(r["performance_quartile"] for r in rows)


def test_dense_rank_ties(spark):
    zoned = spark.createDataFrame(
        [("D1", "a", 50), ("D1", "b", 50), ("D2", "c", 20)],
        "district STRING, neighborhood STRING, quantity_products INT",
    )
    zones = spark.createDataFrame([], "objectid BIGINT, identificacion STRING, nombre STRING")
    cents = spark.createDataFrame([], "key BIGINT, centroid_lon DOUBLE, centroid_lat DOUBLE")
    got = sorted((r["neighborhood"], r["ranking"]) for r in reports.zone_demand_ranking(zoned, zones, cents).collect())
    assert got == [("a", 1), ("b", 1), ("c", 2)]


def test_hot_null_id_group_collapses_to_one_row(spark):
    """A third of the rows share one (NULL) id; the kept row is still the earliest copy."""
    t0 = dt.datetime(2025, 1, 1)
    rows = [(None, i, t0 + dt.timedelta(seconds=1000 - i), f"n{i:04d}") for i in range(1000)]
    rows += [(f"id{i}", i, t0, f"f{i:04d}") for i in range(2000)]
    feed = spark.createDataFrame(rows, "order_id STRING, quantity_products INT, arrived_at TIMESTAMP, file_name STRING")
    kept = kept_orders(feed.repartition(8), ["order_id", "quantity_products"])
    assert kept.count() == 2001
    assert kept.where("order_id IS NULL").first()["quantity_products"] == 999


def test_last_location_matches_pandas(spark, data_root):
    import pandas as pd

    from geodemand.plans import jobs

    tables_dir = f"{data_root}/odd"
    got = {r["employee_id"]: r for r in jobs.employee_last_location(spark, tables_dir).collect()}
    enriched = jobs.enriched_orders(spark, tables_dir).toPandas()
    enriched["t"] = pd.to_datetime(
        enriched["event_date"].where(enriched["event_year"].notna()), format="%d/%m/%Y %H:%M:%S")
    enriched["has_t"] = enriched["t"].notna()
    enriched["oid"] = enriched["order_id"].fillna("")
    enriched["emp"] = enriched["employee_id"].fillna("\0null")
    latest = enriched.sort_values(["has_t", "t", "oid"], ascending=False).groupby("emp").head(1)
    assert len(latest) == len(got)
    for _, row in latest.iterrows():
        g = got[None if row["emp"] == "\0null" else row["emp"]]
        assert g["district"] == row["district"] and g["neighborhood"] == row["neighborhood"]
        expected_t = None if pd.isna(row["t"]) else row["t"].to_pydatetime()
        assert g["last_location"] == expected_t
