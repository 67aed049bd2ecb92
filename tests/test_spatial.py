"""Zone geometry and point-in-polygon: hand-worked cases and a brute-force oracle."""

from __future__ import annotations

import datetime as dt
import math
import struct

import numpy as np
import pytest
from pyspark.sql import functions as F

from geodemand.operators import dedup
from geodemand.operators.spatial import locate_points
from geodemand.plans import areas, jobs
from geodemand.plans.enrich import with_zone, zone_index

from helpers import wkb_multipolygon, wkb_polygon

SQUARE = [(0, 0), (4, 0), (4, 4), (0, 4)]
HOLE = [(1, 1), (2, 1), (2, 2), (1, 2)]
CONCAVE = [(0, 0), (2, 0), (2, 1), (1, 1), (1, 2), (0, 2)]
TRIANGLE = [(0, 0), (4, 0), (0, 4)]
ZONE_SCHEMA = "objectid BIGINT, identificacion STRING, nombre STRING, geometry BINARY"


def zones_df(spark, shapes):
    rows = [(oid, d, n, bytearray(g)) for oid, d, n, g in shapes]
    return spark.createDataFrame(rows, ZONE_SCHEMA)


def hits(spark, zones, points, side=None):
    idx = zone_index(zones, side)
    pts = spark.createDataFrame(
        [(i, float(x) if x is not None else None, float(y) if y is not None else None)
         for i, (x, y) in enumerate(points)],
        "i INT, longitude DOUBLE, latitude DOUBLE",
    )
    out = locate_points(pts, idx).select("i", F.col("_zone.key").alias("k")).collect()
    return {r["i"]: r["k"] for r in out}


@pytest.mark.parametrize("side", [None, 0.5])
def test_border_hole_and_inside(spark, side):
    shifted = [[(x + 10, y) for x, y in ring] for ring in (SQUARE, HOLE)]
    z = zones_df(spark, [
        (1, "D", "n", wkb_polygon([SQUARE, HOLE])),
        (2, "D", "m", wkb_polygon(shifted, big_endian=True)),
    ])
    pts = [(0, 2), (4, 4), (1.5, 1.5), (3, 3), (2, 1.5), (1, 1), (13, 3), (11.5, 1.5), (10, 2)]
    got = hits(spark, z, pts, side)
    assert got == {0: None, 1: None, 2: None, 3: 1, 4: None, 5: None, 6: 2, 7: None, 8: None}


def test_concave_slanted_and_two_parts(spark):
    z = zones_df(spark, [
        (1, "D", "a", wkb_polygon([CONCAVE])),
        (2, "D", "b", wkb_polygon([[(10 + x, y) for x, y in TRIANGLE]], big_endian=True)),
        (3, "D", "c", wkb_multipolygon([[[(20, 0), (21, 0), (21, 1), (20, 1)]],
                                        [[(22, 0), (24, 0), (24, 2), (22, 2)]]])),
    ])
    pts = [(1.5, 1.5), (0.5, 1), (12, 2), (11, 1), (21.5, 0.5), (23, 1), (20.5, 0.5)]
    assert hits(spark, z, pts) == {0: None, 1: 1, 2: None, 3: 2, 4: None, 5: 3, 6: 3}


def test_overlap_takes_lowest_objectid_and_bad_points_match_nothing(spark):
    z = zones_df(spark, [
        (7, "D", "late", wkb_polygon([SQUARE])),
        (2, "D", "early", wkb_polygon([[(1, 1), (3, 1), (3, 3), (1, 3)]])),
    ])
    pts = [(2, 2), (0.5, 0.5), (float("nan"), 1.0), (None, 1.0), (1e300, 1.0)]
    assert hits(spark, z, pts) == {0: 2, 1: 7, 2: None, 3: None, 4: None}


def test_winding_does_not_matter(spark):
    cw = list(reversed(SQUARE))
    z = zones_df(spark, [(1, "D", "n", wkb_polygon([cw, HOLE]))])
    assert hits(spark, z, [(3, 3), (1.5, 1.5)]) == {0: 1, 1: None}


def test_labels_and_sentinels(spark):
    z = zones_df(spark, [
        (1, None, "named", wkb_polygon([SQUARE])),
        (2, "D9", None, wkb_polygon([[(10, 0), (14, 0), (14, 4), (10, 4)]])),
    ])
    pts = spark.createDataFrame(
        [(1, 1.0, 1.0), (2, 11.0, 1.0), (3, 50.0, 50.0)], "i INT, longitude DOUBLE, latitude DOUBLE"
    )
    out = {r["i"]: (r["district"], r["neighborhood"], r["objectid"])
           for r in with_zone(pts, zone_index(z)).collect()}
    assert out == {1: ("None", "named", 1), 2: ("D9", "None", 2),
                   3: ("DESCONOCIDA", "DESCONOCIDO", None)}


def test_centroids_and_summary(spark):
    z = zones_df(spark, [
        (1, "D", "hole", wkb_polygon([SQUARE, HOLE])),
        (2, "D", "concave", wkb_polygon([list(reversed(CONCAVE))], big_endian=True)),
        (3, "D", "tri", wkb_polygon([TRIANGLE])),
        (4, "D", "two", wkb_multipolygon([[[(0, 0), (1, 0), (1, 1), (0, 1)]],
                                          [[(2, 0), (4, 0), (4, 2), (2, 2)]]])),
    ])
    c = {r["objectid"]: r for r in areas.zone_centroids(z).collect()}
    assert c[1]["area"] == pytest.approx(15.0)
    assert (c[1]["centroid_lon"], c[1]["centroid_lat"]) == pytest.approx((61 / 30, 61 / 30))
    assert (c[2]["centroid_lon"], c[2]["centroid_lat"]) == pytest.approx((5 / 6, 5 / 6))
    assert (c[3]["centroid_lon"], c[3]["centroid_lat"]) == pytest.approx((4 / 3, 4 / 3))
    assert (c[4]["centroid_lon"], c[4]["centroid_lat"]) == pytest.approx((2.5, 0.9))
    s = {r["objectid"]: r for r in areas.zone_geometry_summary(z).collect()}
    assert (s[1]["parts"], s[1]["rings"], s[1]["vertices"]) == (1, 2, 10)
    assert (s[4]["parts"], s[4]["rings"], s[4]["vertices"]) == (2, 2, 10)
    assert (s[4]["min_lon"], s[4]["max_lon"], s[4]["max_lat"]) == (0, 4, 2)


def test_service_area_shared_edge_is_inside(spark):
    outline = spark.createDataFrame(
        [("a", bytearray(wkb_polygon([[(0, 0), (1, 0), (1, 1), (0, 1)]]))),
         ("b", bytearray(wkb_polygon([[(1, 0), (2, 0), (2, 1), (1, 1)]], big_endian=True)))],
        "dptompio STRING, geometry BINARY",
    )
    idx = areas.service_index(outline)
    pts = spark.createDataFrame(
        [(0, 1.0, 0.5), (1, 0.5, 0.5), (2, 2.0, 0.5), (3, 1.0, 1.0), (4, 3.0, 0.5)],
        "i INT, longitude DOUBLE, latitude DOUBLE",
    )
    inside = {r["i"] for r in areas.within_service_area(pts, idx).collect()}
    assert inside == {0, 1}


def test_points_meet_few_edges_of_a_detailed_outline(spark):
    circle = [(math.cos(2 * math.pi * i / 1600), math.sin(2 * math.pi * i / 1600)) for i in range(1600)]
    outline = spark.createDataFrame([("a", bytearray(wkb_polygon([circle])))], "dptompio STRING, geometry BINARY")
    index = areas.service_index(outline)
    most = index.cells.select(F.explode("candidates.edges").alias("e")).agg(F.max(F.size("e"))).first()[0]
    assert most < 1600 / 8
    pts = spark.createDataFrame(
        [(i, r * math.cos(i), r * math.sin(i)) for i in range(40) for r in (0.0, 0.5, 0.999, 1.001)],
        "i INT, longitude DOUBLE, latitude DOUBLE",
    )
    inside = areas.within_service_area(pts, index).collect()
    assert len(inside) == 3 * 40 and all(math.hypot(r["longitude"], r["latitude"]) < 1 for r in inside)


def test_overlapping_parts_and_empty_zones(spark):
    z = zones_df(spark, [
        (1, "D", "two", wkb_multipolygon([[SQUARE], [[(2, 2), (6, 2), (6, 6), (2, 6)]]])),
        (2, "D", "none", wkb_polygon([])),
    ])
    # In both parts, on the first one's edge but inside the second, and outside.
    assert hits(spark, z, [(3, 3), (4, 3), (5, 1)], 0.5) == {0: 1, 1: 1, 2: None}
    empty = areas.zone_geometry_summary(z).where("objectid = 2").first()
    assert tuple(empty) == (2, 1, 0, 0, None, None, None, None)
    assert tuple(areas.zone_centroids(z).where("objectid = 2").first()) == (2, 0.0, None, None)


def test_service_area_of_overlapping_and_unevenly_cut_pieces(spark):
    boxes = [(0, 0, 2, 2), (2, 0, 3, 1), (2, 1, 3, 2), (0.5, 1.25, 1.75, 3)]
    outline = spark.createDataFrame(
        [(str(i), bytearray(wkb_polygon([[(a, b), (c, b), (c, d), (a, d)]]))) for i, (a, b, c, d) in enumerate(boxes[:3])],
        "dptompio STRING, geometry BINARY",
    )
    a, b, c, d = boxes[3]
    overlap = spark.createDataFrame(
        [("3", bytearray(wkb_polygon([[(a, b), (c, b), (c, d), (a, d)]])))], outline.schema)
    pts = spark.createDataFrame(
        # On the long edge beside each short one, on the corner where all three meet, on the outside, in the overlap.
        [(0, 2.0, 0.5), (1, 2.0, 1.5), (2, 2.0, 1.0), (3, 2.0, 0.0), (4, 1.5, 1.5), (5, 1.5, 2.5), (6, 1.5, 3.0)],
        "i INT, longitude DOUBLE, latitude DOUBLE",
    )
    inside = lambda o: {r["i"] for r in areas.within_service_area(pts, areas.service_index(o)).collect()}
    assert inside(outline) == {0, 1, 2, 4}
    assert inside(outline.union(overlap)) == {0, 1, 2, 4, 5}


def test_index_follows_a_corrected_zone_map(spark, scratch):
    folder = f"{scratch}/corrected_map"
    for oid in (1, 2):
        zones_df(spark, [(oid, "D", "n", wkb_polygon([SQUARE]))]).write.mode("overwrite").parquet(f"{folder}/zones.parquet")
        pts = spark.createDataFrame([(1.0, 1.0)], "longitude DOUBLE, latitude DOUBLE")
        assert locate_points(pts, jobs.zones_index(spark, folder)).first()["_zone"]["key"] == oid


# --- brute force over the real zone table -----------------------------------------


def decode(buf: bytes):
    """Independent WKB reader: list of polygons, each a list of rings of (x, y)."""
    def geom(pos):
        e = "<" if buf[pos] == 1 else ">"
        (t,) = struct.unpack_from(e + "I", buf, pos + 1)
        pos += 5
        if t == 3:
            (nr,) = struct.unpack_from(e + "I", buf, pos)
            pos += 4
            rings = []
            for _ in range(nr):
                (n,) = struct.unpack_from(e + "I", buf, pos)
                pos += 4
                rings.append([struct.unpack_from(e + "dd", buf, pos + 16 * i) for i in range(n)])
                pos += 16 * n
            return [rings], pos
        (np_,) = struct.unpack_from(e + "I", buf, pos)
        pos += 4
        polys = []
        for _ in range(np_):
            p, pos = geom(pos)
            polys += p
        return polys, pos
    return geom(0)[0]


def brute_force(zones, px, py):
    """Zone of each point: lowest objectid strictly containing it, by even-odd per polygon."""
    out = np.full(len(px), -1, dtype=np.int64)
    valid = np.isfinite(px) & np.isfinite(py)
    for oid, polys in sorted(zones):
        todo = (out < 0) & valid
        x, y = px[todo], py[todo]
        inside_any = np.zeros(len(x), dtype=bool)
        on_edge = np.zeros(len(x), dtype=bool)
        for rings in polys:
            odd = np.zeros(len(x), dtype=bool)
            for ring in rings:
                pts = ring if ring[0] == ring[-1] else ring + [ring[0]]
                for (x1, y1), (x2, y2) in zip(pts[:-1], pts[1:]):
                    cross = (x2 - x1) * (y - y1) - (y2 - y1) * (x - x1)
                    on_edge |= (cross == 0) & (np.minimum(x1, x2) <= x) & (x <= np.maximum(x1, x2)) \
                        & (np.minimum(y1, y2) <= y) & (y <= np.maximum(y1, y2))
                    odd ^= ((y1 > y) != (y2 > y)) & ((cross > 0) == (y2 > y1))
            inside_any |= odd
        hit = inside_any & ~on_edge
        idx = np.flatnonzero(todo)[hit]
        out[idx] = oid
    return out


@pytest.mark.parametrize("table_set", ["sf0.001", "odd"])
def test_locate_matches_brute_force(spark, data_root, table_set):
    tables_dir = f"{data_root}/{table_set}"
    zones = [(r["objectid"], decode(bytes(r["geometry"])))
             for r in spark.read.parquet(f"{tables_dir}/zones.parquet").collect()]
    got = jobs.locate_order_points(spark, tables_dir).collect()
    px = np.array([r["longitude"] if r["longitude"] is not None else np.nan for r in got], dtype=float)
    py = np.array([r["latitude"] if r["latitude"] is not None else np.nan for r in got], dtype=float)
    expected = brute_force(zones, px, py)
    actual = np.array([r["objectid"] if r["objectid"] is not None else -1 for r in got])
    assert len(got) == spark.read.parquet(f"{tables_dir}/order_feed.parquet").count()
    assert (actual == expected).all(), np.flatnonzero(actual != expected)[:10]


def test_cell_side_does_not_change_zones(spark, data_root):
    tables_dir = f"{data_root}/sf0.001"
    feed = spark.read.parquet(f"{tables_dir}/order_feed.parquet").select(
        "file_name", "order_id", "latitude", "longitude")
    zones = spark.read.parquet(f"{tables_dir}/zones.parquet")
    results = []
    for side in (1 / 64, 1 / 1024):
        located = areas.locate_order_points(feed, zone_index(zones, side))
        results.append(sorted((r["file_name"], r["objectid"] or -1) for r in located.collect()))
    assert results[0] == results[1]


def test_zone_demand_density_adds_up(spark, data_root):
    from geodemand.plans.orders import zoned_orders

    tables_dir = f"{data_root}/sf0.001"
    got = jobs.zone_demand_density(spark, tables_dir)
    zoned = zoned_orders(spark.read.parquet(f"{tables_dir}/order_feed.parquet"),
                         jobs.zones_index(spark, tables_dir), ["order_id", "quantity_products"])
    expected = zoned.where(F.col("objectid").isNotNull() & F.col("event_time").isNotNull()).agg(
        F.sum("quantity_products")).first()[0]
    assert got.agg(F.sum("units")).first()[0] == expected
    assert got.where(F.abs(F.col("units_per_km2") * F.col("area_km2") - F.col("units")) > 1e-6).count() == 0
    # A zone of 1/64 by 1/64 degree near the equator is about 3 km².
    z = zones_df(spark, [(1, "D", "n", wkb_polygon([[(0, 0), (1 / 64, 0), (1 / 64, 1 / 64), (0, 1 / 64)]]))])
    c = areas.zone_centroids(z).withColumnRenamed("objectid", "key")
    from geodemand.plans.reports import zone_demand_density

    orders = spark.createDataFrame(
        [("o1", 6, 1, dt.datetime(2025, 1, 3, 10, 0, 0))],
        "order_id STRING, quantity_products INT, objectid BIGINT, event_time TIMESTAMP")
    r = zone_demand_density(orders, z, c).first()
    assert r["area_km2"] == pytest.approx((111.195 / 64) ** 2, rel=1e-3)


def test_shuffled_index_join_equals_broadcast(spark, data_root):
    """Beyond the broadcast limit the index is joined by a shuffle on the cell, with the same zones."""
    import dataclasses

    tables_dir = f"{data_root}/sf0.001"
    idx = jobs.zones_index(spark, tables_dir)
    shuffled = dataclasses.replace(idx, broadcast_limit=0)
    assert idx.broadcastable and not shuffled.broadcastable
    feed = spark.read.parquet(f"{tables_dir}/order_feed.parquet")
    a = sorted((r[0], r[4] or -1) for r in areas.locate_order_points(feed, idx).collect())
    # Keep adaptive execution from turning the shuffle join back into a broadcast.
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        b = sorted((r[0], r[4] or -1) for r in areas.locate_order_points(feed, shuffled).collect())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    assert a == b


def test_service_area_matches_brute_force(spark, data_root):
    """Inside the union: strictly inside a piece, or on edges of two pieces but off the outer boundary."""
    tables_dir = f"{data_root}/odd"
    pieces = [decode(bytes(r["geometry"]))
              for r in spark.read.parquet(f"{tables_dir}/city_outline.parquet").collect()]
    got = {r["order_id"] for r in jobs.orders_within_service_area(spark, tables_dir).collect()}
    kept = dedup.kept_orders(spark.read.parquet(f"{tables_dir}/order_feed.parquet"),
                            ["order_id", "latitude", "longitude"]).collect()
    px = np.array([r["longitude"] if r["longitude"] is not None else np.nan for r in kept], dtype=float)
    py = np.array([r["latitude"] if r["latitude"] is not None else np.nan for r in kept], dtype=float)
    valid = np.isfinite(px) & np.isfinite(py)

    def segments(polys):
        for rings in polys:
            for ring in rings:
                pts = ring if ring[0] == ring[-1] else ring + [ring[0]]
                yield from zip(pts[:-1], pts[1:])

    counts = {}
    for polys in pieces:
        for a, b in segments(polys):
            key = (min(a, b), max(a, b))
            counts[key] = counts.get(key, 0) + 1
    strict = np.zeros(len(px), dtype=bool)
    touching = np.zeros(len(px), dtype=int)
    outer = np.zeros(len(px), dtype=bool)
    for polys in pieces:
        odd = np.zeros(len(px), dtype=bool)
        on = np.zeros(len(px), dtype=bool)
        for (x1, y1), (x2, y2) in segments(polys):
            cross = (x2 - x1) * (py - y1) - (y2 - y1) * (px - x1)
            hit = (cross == 0) & (np.minimum(x1, x2) <= px) & (px <= np.maximum(x1, x2)) \
                & (np.minimum(y1, y2) <= py) & (py <= np.maximum(y1, y2))
            on |= hit
            if counts[(min((x1, y1), (x2, y2)), max((x1, y1), (x2, y2)))] % 2 == 1:
                outer |= hit
            odd ^= ((y1 > py) != (y2 > py)) & ((cross > 0) == (y2 > y1))
        strict |= odd & ~on
        touching += on
    inside = valid & (strict | ((touching >= 2) & ~outer))
    expected = {r["order_id"] for r, ok in zip(kept, inside) if ok}
    assert got == expected
