"""Marketing and field reports against plain Python versions of their definitions."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from geodemand.plans import areas, insights, jobs
from geodemand.plans.orders import timed_orders


@pytest.fixture(scope="module")
def tables_dir(data_root):
    return f"{data_root}/sf0.001"


def named(rows, master, key):
    """Rows with a time whose id text is the value of a master id."""
    ids = {r[key] for r in master.collect()}
    for r in rows:
        text = r[key]
        if r["event_time"] and text and text.isascii() and text.isdigit() and int(text) in ids:
            yield int(text), r


def test_segments(spark, tables_dir):
    rows = jobs.customer_segments(spark, tables_dir).collect()
    for figure, score, sign in (("recency_days", "recency_score", 1), ("total_orders", "orders_score", -1), ("total_products", "units_score", -1)):
        known = [sign * r[figure] for r in rows if r[figure] is not None]
        for r in rows:
            better = None if r[figure] is None else sum(v < sign * r[figure] for v in known)
            assert r[score] == (None if better is None else 5 - 5 * better // len(known))


def test_repeat_rate(spark, tables_dir):
    feed, customers = (spark.read.parquet(f"{tables_dir}/{t}.parquet") for t in ("order_feed", "customer_master"))
    orders = timed_orders(feed, ["order_id", "customer_id"]).where("order_id IS NOT NULL").collect()
    times = defaultdict(list)
    for who, r in named(orders, customers, "customer_id"):
        times[who].append(r["event_time"])
    all_, again = defaultdict(set), defaultdict(set)
    for who, found in times.items():
        found.sort()
        for i, t in enumerate(found):
            month = t.date().replace(day=1)
            all_[month].add(who)
            if i + 1 < len(found) and (found[i + 1] - t).total_seconds() <= 30 * 86400:
                again[month].add(who)
    got = {r["month"]: (r["customers"], r["repeat_customers"]) for r in jobs.repeat_customer_rate(spark, tables_dir).collect()}
    assert got == {m: (len(c), len(again[m])) for m, c in all_.items()}


def test_territory_and_routes(spark, tables_dir):
    feed, employees = (spark.read.parquet(f"{tables_dir}/{t}.parquet") for t in ("order_feed", "employee_master"))
    zoned = jobs._zoned(spark, tables_dir, ["order_id", "employee_id", "quantity_products"]).collect()
    groups = defaultdict(list)
    for who, r in named(zoned, employees, "employee_id"):
        groups[who, r["event_time"].date().replace(day=1)].append(r)
    expected = {
        key: (
            sum(r["order_id"] is not None for r in rows),
            len({r["district"] for r in rows} - {"None", "DESCONOCIDA"}),
            len({(r["district"], r["neighborhood"]) for r in rows if r["neighborhood"] not in ("None", "DESCONOCIDO")}),
            sorted({r["objectid"] for r in rows} - {None}),
        )
        for key, rows in groups.items()
    }
    got = jobs.employee_territory(spark, tables_dir).collect()
    assert {(r["employee_id"], r["month"]): (r["orders"], r["districts"], r["neighborhoods"], r["zone_ids"]) for r in got} == expected

    timed = timed_orders(feed, ["order_id", "employee_id", "latitude", "longitude"])
    stops = areas.within_service_area(timed, jobs.area_index(spark, tables_dir)).collect()
    days = defaultdict(list)
    for who, r in named(stops, employees, "employee_id"):
        days[who, r["event_time"].date()].append((r["event_time"], r["order_id"] or "", math.radians(r["latitude"]), math.radians(r["longitude"])))

    def km(a, b):
        cos = math.sin(a[2]) * math.sin(b[2]) + math.cos(a[2]) * math.cos(b[2]) * math.cos(a[3] - b[3])
        return 6371.0088 * math.acos(min(1.0, cos))

    routes = {(r["employee_id"], r["day"]): r for r in jobs.employee_daily_routes(spark, tables_dir).collect()}
    assert routes.keys() == days.keys() and any(len(d) > 2 for d in days.values())
    for key, day in days.items():
        day.sort()
        assert routes[key]["stops"] == len(day)
        assert routes[key]["distance_km"] == pytest.approx(sum(map(km, day, day[1:])), abs=1e-3)


def columns_below_windows(plan):
    """The types of the columns that each window of a plan gets, the last window first."""
    kinds = [plan.child().schema().simpleString()] if plan.nodeName() == "Window" else []
    return kinds + [k for i in range(plan.children().size()) for k in columns_below_windows(plan.children().apply(i))]


def test_routes_carry_order_ids_once_and_only_to_order_stops(spark):
    # Made-up stops: one degree of latitude apart, two at the same time, one without an id, one at another hour.
    stops = spark.createDataFrame(
        [("a", "7", 1.0, "08:00:00"), (None, "07", 0.0, "08:00:00"), ("b", "7", 2.0, "08:30:00"), ("A", "7", 4.0, "10:00:00"),
         ("c", "8", 5.0, "10:00:00"), ("d", "9", 6.0, "10:00:00"), ("e", None, 6.0, "10:00:00"), ("f", "7", 9.0, None)],
        "order_id STRING, employee_id STRING, latitude DOUBLE, time STRING",
    ).selectExpr("order_id", "employee_id", "latitude", "0D AS longitude", "CAST('2025-03-01 ' || time AS TIMESTAMP) AS event_time")
    routes = insights.employee_daily_routes(stops, spark.createDataFrame([(7,), (8,)], "employee_id INT"))
    degree = math.radians(1) * insights.EARTH_RADIUS_KM
    got = {r["employee_id"]: (r["stops"], str(r["first_stop"])[11:], str(r["last_stop"])[11:], r["distance_km"]) for r in routes.collect()}
    assert got == {7: (4, "08:00:00", "10:00:00", pytest.approx(4 * degree)), 8: (1, "10:00:00", "10:00:00", 0.0)}
    days, hours = columns_below_windows(routes._jdf.queryExecution().optimizedPlan())
    assert (days.count("string"), hours.count("string")) == (0, 1)


def test_demand_shift(spark, tables_dir):
    features = jobs.feature_rows(spark, tables_dir).where(F.col("event_date").isNotNull() & F.col("quantity_products").isNotNull())
    sides = defaultdict(lambda: ([], []))
    for r in features.collect():
        if str(r["event_date"]) <= "2025-06-30":
            sides[r["neighborhood"]][str(r["event_date"]) >= "2025-06-01"].append(r["quantity_products"])
    got = {r["neighborhood"]: r for r in jobs.demand_shift(spark, tables_dir).collect()}
    assert got.keys() == sides.keys()
    for name, (a, b) in sides.items():
        r = got[name]
        assert (r["earlier_days"], r["recent_days"]) == (len(a), len(b))
        if not a or not b:
            assert r["shift"] is None and r["changed"] is None
            continue
        shift = max(abs(sum(x <= v for x in a) / len(a) - sum(x <= v for x in b) / len(b)) for v in a + b)
        assert r["shift"] == pytest.approx(shift)
        assert r["changed"] == (shift > 1.358 * math.sqrt((len(a) + len(b)) / (len(a) * len(b))))
