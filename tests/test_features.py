"""Demand features and forecasts on small series the tests build."""

from __future__ import annotations

import datetime as dt

import pytest

from geodemand.plans import features, models

D = dt.date


@pytest.fixture(scope="module")
def gap_series(spark):
    """Demand 10, 20, 40 on days 1, 2 and 5 of one neighborhood, as zoned orders."""
    rows = [("n1", D(2025, 1, 1), 10), ("n1", D(2025, 1, 2), 20), ("n1", D(2025, 1, 5), 40)]
    return spark.createDataFrame(
        [(n, d, q) for n, d, q in rows], "neighborhood STRING, approved_date DATE, quantity_products INT"
    )


def test_lags_are_by_row(spark, gap_series):
    got = [(r["demand_lag_1"], r["demand_lag_2"], r["avg_demand_2d"])
           for r in features.demand_features(gap_series).orderBy("event_date").collect()]
    assert got == [(0, 0, 0.0), (10, 0, 10.0), (20, 10, 15.0)]


def test_calendar_lags_are_by_day(spark, gap_series):
    got = features.demand_features_calendar(gap_series, "2025-01-06").orderBy("event_date").collect()
    assert [r["quantity_products"] for r in got] == [10, 20, 0, 0, 40, 0]
    assert [r["demand_lag_1"] for r in got] == [0, 10, 20, 0, 0, 40]
    assert [r["avg_demand_2d"] for r in got] == [0.0, 10.0, 15.0, 10.0, 0.0, 20.0]


def test_next_day_rows(spark, gap_series):
    feats = features.demand_features(gap_series, keep_raw=True)
    plain = features.next_day_features(feats.drop("_lag1"), "2025-01-05 23:59:59").first()
    assert (plain["day_number"], plain["demand_lag_1"], plain["demand_lag_2"], plain["avg_demand_2d"]) == (2, 20, 10, 15.0)
    shifted = features.next_day_features(feats, "2025-01-05 23:59:59", shift_lags=True).first()
    assert (shifted["demand_lag_1"], shifted["demand_lag_2"], shifted["avg_demand_2d"]) == (40, 20, 30.0)


def test_recursive_week(spark, gap_series):
    got = features.recursive_week_forecast(features.demand_features(gap_series), "2025-01-05 23:59:59")
    vals = [r["forecast"] for r in got.orderBy("step").collect()]
    chain = [40.0, (20 + 40) / 2]
    for _ in range(6):
        chain.append((chain[-2] + chain[-1]) / 2)
    assert vals == chain[1:]


def test_next_day_number():
    assert features.next_day_number("2025-06-30 23:59:59") == 3
    assert features.next_day_number("2024-01-06 12:00:00") == 1


def test_bias_example(spark):
    scored = spark.createDataFrame(
        [("n", 10, 15.0), ("n", 30, 35.0)], "neighborhood STRING, quantity_products BIGINT, prediction DOUBLE"
    )
    r = models.prediction_bias(scored).first()
    assert (r["avg_bias"], r["bias_percentage"]) == (5.0, 0.25)


def test_holdout_is_repeatable_and_near_80_20(spark):
    rows = [(f"n{i % 37}", D(2025, 1, 1) + dt.timedelta(days=i % 181)) for i in range(5000)]
    df = spark.createDataFrame(rows, "neighborhood STRING, event_date DATE").distinct()
    a = {(r[0], r[1]): r[2] for r in features.holdout_split(df).collect()}
    b = {(r[0], r[1]): r[2] for r in features.holdout_split(df.repartition(7)).collect()}
    assert a == b
    n = len(a)
    share = sum(1 for v in a.values() if v == "test") / n
    assert abs(share - 0.2) <= 3 * (0.16 / n) ** 0.5


def test_no_side_of_a_small_split_is_empty(spark):
    for k in range(12):
        rows = [(f"made-up {k}", D(2025, 1, 1) + dt.timedelta(days=i)) for i in range(10)]
        df = spark.createDataFrame(rows, "neighborhood STRING, event_date DATE")
        assert {r["side"] for r in features.holdout_split(df).collect()} == {"train", "test"}


def test_metrics_match_definition(spark):
    df = spark.createDataFrame([(1.0, 2), (3.0, 3), (5.0, 7), (None, 4)], "p DOUBLE, y BIGINT")
    df = df.where("p IS NOT NULL")
    r = features.regression_metrics(df, "p", "y").first()
    ys, ps = [2, 3, 7], [1.0, 3.0, 5.0]
    mean = sum(ys) / 3
    assert r["rows"] == 3
    assert r["rmse"] == pytest.approx((sum((p - y) ** 2 for p, y in zip(ps, ys)) / 3) ** 0.5)
    assert r["mae"] == pytest.approx(sum(abs(p - y) for p, y in zip(ps, ys)) / 3)
    assert r["r2"] == pytest.approx(1 - sum((p - y) ** 2 for p, y in zip(ps, ys)) / sum((y - mean) ** 2 for y in ys))
