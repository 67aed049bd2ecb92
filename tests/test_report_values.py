"""Dashboard reports on a few orders with known answers, and reruns that must add nothing."""

from __future__ import annotations

import datetime as dt

import pytest

from geodemand.plans import jobs, quality, reports

D = dt.date
NAN = float("nan")


@pytest.fixture(scope="module")
def zoned(spark):
    # Orders made up for the test: a tie, a missing quantity, an unknown zone and an order without id and time.
    rows = [
        ("a", "1", 5, "D1", "n1", dt.datetime(2025, 2, 1, 10), 6.2),
        ("b", "1", None, "D1", "n1", dt.datetime(2025, 2, 15, 0), 6.2),
        ("c", "2", 7, "D1", "n2", dt.datetime(2025, 3, 1, 23), 6.2),
        ("d", "2", 7, "D2", "n0", dt.datetime(2025, 1, 31, 23), 6.2),
        ("e", None, 100, "DESCONOCIDA", "DESCONOCIDO", dt.datetime(2025, 3, 2, 5), NAN),
        (None, "3", None, "D2", "n2", None, None),
    ]
    schema = ("order_id STRING, customer_id STRING, quantity_products INT, district STRING, neighborhood STRING, "
              "event_time TIMESTAMP, latitude DOUBLE")
    return spark.createDataFrame(rows, schema).selectExpr(
        "*", "to_date(event_time) AS approved_date", "CAST(event_time AS STRING) AS date",
        "customer_id AS employee_id", "latitude AS longitude")


def test_top_neighborhoods(zoned):
    got = [tuple(r) for r in reports.top_neighborhoods(zoned, 2).orderBy("rank").collect()]
    assert got == [(1, "n0", 7), (2, "n2", 7)]


def test_district_metrics(zoned):
    got = reports.district_metrics(zoned, "month", "2025-02-01", "2025-05-31", ["D1", "DESCONOCIDA"])
    assert {tuple(r) for r in got.collect()} == {
        ("D1", D(2025, 2, 1), 2, 5), ("D1", D(2025, 3, 1), 1, 7), ("DESCONOCIDA", D(2025, 3, 1), 1, 100)}


def test_zone_daily_demand(zoned):
    assert {tuple(r) for r in reports.zone_daily_demand(zoned).collect()} == {
        ("D1", "n1", D(2025, 2, 1), 1, 5), ("D1", "n1", D(2025, 2, 15), 1, None), ("D1", "n2", D(2025, 3, 1), 1, 7),
        ("D2", "n0", D(2025, 1, 31), 1, 7), ("DESCONOCIDA", "DESCONOCIDO", D(2025, 3, 2), 1, 100)}


def test_order_quality_profile(zoned):
    got = {r[0]: tuple(r)[1:] for r in quality.order_quality_profile(zoned).collect()}
    assert got == {
        "order_id": (6, 1, 0), "customer_id": (6, 1, 0), "employee_id": (6, 1, 0), "quantity_products": (6, 2, 0),
        "latitude": (6, 1, 1), "longitude": (6, 1, 1), "event_date": (6, 1, 0), "event_time": (6, 1, 0),
        "district": (6, 0, 1), "neighborhood": (6, 0, 1)}


@pytest.mark.parametrize("job", [jobs.enrich_orders, jobs.merge_landing_into_order_log])
def test_a_second_run_adds_nothing(spark, data_root, job):
    first = sorted(str(r["order_id"]) for r in job(spark, f"{data_root}/sf0.001").collect())
    again = sorted(str(r["order_id"]) for r in job(spark, f"{data_root}/sf0.001").collect())
    assert first and first == again and len(set(first)) == len(first)
