"""Zone geometry products and the city's service area.

* ``zone_geometry_summary`` - parts, rings, vertices and bounding box per zone.
* ``zone_centroids`` - planar area and area-weighted centroid per zone.
* ``service_index`` - grid index of the union of the city-outline pieces; a
  point on an edge two pieces share is inside, one on the outer boundary out.
  Pieces may overlap, and a long edge may meet several shorter ones.
* ``suggest_zones`` - the nearest labelled zone of points that have no district.
* ``locate_order_points`` - the zone of every order-log row, repeats kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geodemand.operators.nearest import nearest_polygon
from geodemand.operators.spatial import (
    DEFAULT_CELL,
    ZoneIndex,
    area_centroids,
    build_index,
    geometry_summary,
    locate_points,
    ring_edges,
    split_at_vertices,
    union_boundary_edges,
    zone_rings,
)


def zone_geometry_summary(zones: DataFrame) -> DataFrame:
    return geometry_summary(zone_rings(zones)).select(
        F.col("key").alias("objectid"),
        "parts", "rings", "vertices", "min_lon", "min_lat", "max_lon", "max_lat",
    )


def zone_centroids(zones: DataFrame) -> DataFrame:
    return area_centroids(zone_rings(zones)).select(
        F.col("key").alias("objectid"), "area", "centroid_lon", "centroid_lat"
    )


def service_index(outline: DataFrame, side: float | None = DEFAULT_CELL) -> ZoneIndex:
    """Grid index of the union of all outline pieces (one region, key 0).

    A point is inside if it is strictly inside a piece, or inside the lines
    that are left once the edges shared by two pieces are gone. Where a third
    piece overlaps a shared edge, a point where its own edge crosses is outside.
    """
    pieces = outline.select(
        F.monotonically_increasing_id().alias("piece"), "geometry"
    )
    edges = ring_edges(zone_rings(pieces, key="piece"))
    part = F.struct("key", "part").alias("part")
    alone = edges.select(F.lit(0).cast("bigint").alias("key"), part, "x1", "y1", "x2", "y2")
    together = union_boundary_edges(split_at_vertices(edges))
    outer = F.struct(F.lit(-1).cast("bigint").alias("key"), F.lit(-1).alias("part")).alias("part")
    lines = alone.union(together.select("key", outer, "x1", "y1", "x2", "y2"))
    # One region as large as the city has many edges, and needs finer cells than a zone.
    return build_index(lines, side=side, cells_per_zone=None)


def within_service_area(orders: DataFrame, index: ZoneIndex) -> DataFrame:
    """Orders whose point lies in the service area."""
    located = locate_points(orders, index, hit="_area")
    return located.where(F.col("_area").isNotNull()).drop("_area")


def suggest_zones(points: DataFrame, zones: DataFrame) -> DataFrame:
    """The nearest zone with a known district for each point, with its labels and distance.

    A point in no zone, or in one without a district, still belongs to the
    demand of the place where it lies.
    """
    labelled = zones.where(F.col("identificacion").isNotNull())
    edges = ring_edges(zone_rings(labelled)).persist()
    located = locate_points(points, build_index(edges), hit="_holds").withColumn("_inside", F.col("_holds.key")).drop("_holds")
    nearest = nearest_polygon(located, edges, "_inside").drop("_inside")
    labels = labelled.select(
        F.col("objectid").cast("bigint").alias("key"),
        F.col("identificacion").alias("district"),
        F.col("nombre").alias("neighborhood"),
    )
    return nearest.join(labels, "key", "left").select(
        *points.columns, F.col("key").alias("objectid"), "district", "neighborhood", "distance"
    )


def locate_order_points(feed: DataFrame, index: ZoneIndex) -> DataFrame:
    """Zone ``objectid`` of every order-log row (NULL when no zone contains it)."""
    rows = feed.select("file_name", "order_id", "latitude", "longitude")
    return locate_points(rows, index, hit="_zone").select(
        "file_name", "order_id", "latitude", "longitude", F.col("_zone.key").alias("objectid")
    )
