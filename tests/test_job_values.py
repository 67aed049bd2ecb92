"""Values of jobs whose results no other test states, against pandas or plain loops."""

from __future__ import annotations

import math
from decimal import ROUND_HALF_UP, Decimal

import pytest

from geodemand.plans import jobs, models
from geodemand.operators.spatial import zone_rings

from helpers import as_bag


@pytest.fixture(scope="module")
def tables(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def kept(spark, tables):
    """The first copy of each order by arrival, then file name."""
    feed = spark.read.parquet(f"{tables}/order_feed.parquet").collect()
    first = {}
    for r in sorted(feed, key=lambda r: (r.arrived_at, r.file_name)):
        first.setdefault(r.order_id, r)
    return list(first.values())


def strictly_inside(x, y, rings):
    inside = False
    for ring in rings:
        for (x1, y1), (x2, y2) in zip(ring, ring[1:]):
            dx, dy = x2 - x1, y2 - y1
            length = dx * dx + dy * dy
            t = min(1, max(0, ((x - x1) * dx + (y - y1) * dy) / length)) if length else 0
            if math.hypot(x - x1 - t * dx, y - y1 - t * dy) < 1e-13:
                return False
            if (y1 > y) != (y2 > y) and x < dx * (y - y1) / (y2 - y1) + x1:
                inside = not inside
    return inside


def test_unresolved_orders(spark, tables, kept):
    zones = spark.read.parquet(f"{tables}/zones.parquet")
    rings = {}
    for r in zone_rings(zones).collect():
        rings.setdefault(r.key, []).append(list(zip(r.xs, r.ys)))
    labels = {r.objectid: (r.identificacion or "None", r.nombre or "None") for r in zones.collect()}
    boxes = {k: [f(p[i] for ring in v for p in ring) for i in (0, 1) for f in (min, max)] for k, v in rings.items()}
    expected = []
    for r in kept:
        x, y, hit = r.longitude, r.latitude, None
        if x is not None and y is not None and x == x and y == y:
            near = sorted(k for k, (x0, x1, y0, y1) in boxes.items() if x0 <= x <= x1 and y0 <= y <= y1)
            hit = next((k for k in near if strictly_inside(x, y, rings[k])), None)
        district, neighborhood = labels.get(hit, ("DESCONOCIDA", "DESCONOCIDO"))
        if district in ("None", "DESCONOCIDA"):
            expected.append((r.order_id, y, x, district, neighborhood, hit))
    assert as_bag(jobs.unresolved_order_points(spark, tables).collect()) == as_bag(expected)


def test_approximate_quartiles_stay_within_their_error(spark, tables, kept):
    totals = {}
    for r in kept:
        if r.quantity_products is not None:
            totals[r.employee_id] = totals.get(r.employee_id, 0) + r.quantity_products
    values, n = list(totals.values()), len(totals)
    found = jobs.employee_quartiles_approx(spark, tables).collect()
    assert len(found) == 1
    for p, cut in zip((0.25, 0.5, 0.75), found[0], strict=True):
        assert cut in values
        assert sum(v < cut for v in values) <= (p + 0.1) * n
        assert sum(v <= cut for v in values) >= (p - 0.1) * n


def test_snapshots_equal_their_sources(spark, tables):
    for _ in range(2):
        counts = {r.table_name: r.row_count for r in jobs.load_dimension_snapshots(spark, tables).collect()}
        names = {"customer_master": "customers", "employee_master": "employees", "zones": "geodata", "city_outline": "city_outline"}
        assert counts.keys() == names.keys()
        for source, table in names.items():
            rows, copy = spark.read.parquet(f"{tables}/{source}.parquet"), spark.table(f"geodemand.bronze_{table}")
            assert copy.schema == rows.schema and copy.count() == counts[source] == rows.count()
            assert copy.exceptAll(rows).isEmpty()


def test_backtest_measures_june(spark, tables):
    rows = jobs.feature_rows(spark, tables).where("event_date BETWEEN '2025-06-01' AND '2025-06-30'").toPandas()
    found = {r.model: r for r in jobs.time_split_backtest(spark, tables).collect()}
    assert found.keys() == {"LinearRegression", "RandomForest", "GradientBoostedTrees", "naive"}
    assert {r.test_rows for r in found.values()} == {len(rows)}
    known = rows.dropna(subset=["quantity_products"])
    actual = known["quantity_products"].astype(float)
    error = actual - known["avg_demand_2d"]
    assert found["naive"].rmse == pytest.approx(math.sqrt((error**2).mean()))
    assert found["naive"].mae == pytest.approx(error.abs().mean())
    assert found["naive"].r2 == pytest.approx(1 - (error**2).sum() / ((actual - actual.mean()) ** 2).sum())
    assert all(0 < r.mae <= r.rmse for r in found.values())


def test_forecast_stands_beside_its_bias(spark, tables):
    published = jobs.forecast_demand(spark, tables)
    found = {r.neighborhood: r for r in published.collect()}
    model = models.load_model(jobs.model_path(spark, tables))
    history = model.transform(jobs.feature_rows(spark, tables)).toPandas()
    tomorrow = {r.neighborhood: r.prediction for r in model.transform(jobs.next_day_features(spark, tables)).collect()}
    assert found.keys() == set(history["neighborhood"]) == tomorrow.keys()
    for name, rows in history.groupby("neighborhood"):
        real, bias = rows["quantity_products"].mean(), rows["prediction"].mean() - rows["quantity_products"].mean()
        share = float(Decimal(repr(float(bias / real))).quantize(Decimal("0.001"), ROUND_HALF_UP)) if real else None
        assert found[name].prediction == pytest.approx(tomorrow[name])
        assert found[name].avg_bias == pytest.approx(bias, abs=1e-9)
        assert found[name].bias_percentage == (None if share is None else pytest.approx(share, abs=1e-9))
    assert as_bag(spark.table("geodemand.gold_demand_prediction_table").collect()) == as_bag(published.collect())
