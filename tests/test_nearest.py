"""The nearest zone of a point against a plain search through all edges."""

from __future__ import annotations

import math

import pytest

from geodemand.plans import areas, jobs

from helpers import wkb_multipolygon, wkb_polygon

SQUARE = lambda x, y, s: [(x, y), (x + s, y), (x + s, y + s), (x, y + s)]
ZONES = "objectid BIGINT, identificacion STRING, nombre STRING, geometry BINARY"


def plain_distance(px, py, rings):
    """0 inside the polygons (even-odd over all rings), else the distance to the nearest edge."""
    least, inside = math.inf, False
    for ring in rings:
        for (x1, y1), (x2, y2) in zip(ring, ring[1:]):
            dx, dy = x2 - x1, y2 - y1
            length = dx * dx + dy * dy
            t = min(1, max(0, ((px - x1) * dx + (py - y1) * dy) / length)) if length else 0
            least = min(least, math.hypot(px - x1 - t * dx, py - y1 - t * dy))
            if (y1 > py) != (y2 > py) and px < dx * (py - y1) / (y2 - y1) + x1:
                inside = not inside
    return 0 if inside or least < 1e-9 else least


def plain_nearest(px, py, zones):
    far = [(plain_distance(px, py, rings), key) for key, rings in zones if rings]
    if not far:
        return None, None
    least = min(d for d, _ in far)
    return min(k for d, k in far if d <= least + 1e-9), least


def rings_of(spark, zones):
    from geodemand.operators.spatial import zone_rings

    found = {}
    for r in zone_rings(zones).collect():
        found.setdefault(r.key, []).append(list(zip(r.xs, r.ys)))
    return found


def compare(rows, zones):
    for r in rows:
        key, far = plain_nearest(r.longitude, r.latitude, zones)
        assert (r.objectid, r.distance) == (key, pytest.approx(far, abs=1e-12)), r


def test_holes_ties_overlaps_and_far_points(spark):
    rows = [
        (5, "01", "a", wkb_polygon([SQUARE(0, 0, 4), SQUARE(1, 1, 2)])),
        (3, "02", None, wkb_polygon([SQUARE(6, 0, 4)], big_endian=True)),
        (2, "03", "c", wkb_multipolygon([[SQUARE(20, 20, 1)], [SQUARE(3, -3, 1)]])),
        (1, None, "no district", wkb_polygon([SQUARE(4, 0, 2)])),
        (9, "04", "over", wkb_polygon([SQUARE(7, 1, 1)])),
    ]
    zones = spark.createDataFrame(rows, ZONES)
    points = [(5.0, 2.0), (2.0, 2.0), (1.5, 2.0), (7.5, 1.5), (6.0, 1.0), (0.5, 0.5), (500.0, -80.0), (12.0, 12.0), (4.0, -1.0), (-1e-10, 1.0)]
    frame = spark.createDataFrame([(str(i), y, x) for i, (x, y) in enumerate(points)], "order_id STRING, latitude DOUBLE, longitude DOUBLE")
    found = areas.suggest_zones(frame, zones).collect()
    assert len(found) == len(points)
    rings = rings_of(spark, zones.where("identificacion IS NOT NULL"))
    compare(found, list(rings.items()))
    tie = next(r for r in found if r.order_id == "0")
    assert (tie.objectid, tie.district, tie.neighborhood, tie.distance) == (3, "02", None, 1.0)


def test_points_without_coordinates_and_no_zones(spark):
    points = spark.createDataFrame([("a", None, 1.0), ("b", float("nan"), 1.0), (None, 1.0, 1.0)], "order_id STRING, latitude DOUBLE, longitude DOUBLE")
    zones = spark.createDataFrame([(1, "01", "a", wkb_polygon([SQUARE(0, 0, 4)]))], ZONES)
    assert {r.order_id: r.objectid for r in areas.suggest_zones(points, zones).collect()} == {"a": None, "b": None, None: 1}
    none = areas.suggest_zones(points, zones.where("objectid = 2")).collect()
    assert len(none) == 3 and all(r.objectid is None and r.distance is None for r in none)


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_unresolved_orders_equal_plain_search(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    found = jobs.resolve_orders_to_nearest_zone(spark, tables).collect()
    unresolved = {r.order_id for r in jobs.unresolved_order_points(spark, tables).collect()}
    in_city = {r.order_id for r in jobs.orders_within_service_area(spark, tables).collect()}
    assert {r.order_id for r in found} == unresolved & in_city and len(found) == len(unresolved & in_city)
    zones = spark.read.parquet(f"{tables}/zones.parquet").where("identificacion IS NOT NULL")
    compare(found, list(rings_of(spark, zones).items()))


def test_points_are_computed_once_and_measured_where_they_are(spark):
    made = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            made.add(len(batch))
            yield batch

    ids = spark.range(0, 400, 1, 8).selectExpr("id", "id / 100 AS latitude", "5.0D AS longitude")
    points = ids.mapInPandas(count, ids.schema)
    zones = spark.createDataFrame([(1, "01", "a", wkb_polygon([SQUARE(0, 0, 4)]))], ZONES)
    found = areas.suggest_zones(points, zones).selectExpr("*", "spark_partition_id() AS task").collect()
    assert len(found) == made.value == 400 and {r.distance for r in found} == {1.0}
    assert len({r.task for r in found}) == 8
