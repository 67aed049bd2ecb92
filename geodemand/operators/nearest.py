"""The nearest polygon to each point, for points that lie in none.

Points are grouped by grid cell. On ever coarser grids, a cell looks for a
corner of a polygon in its neighbourhood. The first grid that has one bounds how
far away the nearest edge can be, and so how wide a window must be searched. Of
the edges in it, the cell keeps those that may be the nearest to some point
inside it; only these are measured for each point. They grow with the polygons,
not with the points, so they go to the points, which stay where they are.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, functions as F

from geodemand.operators.spatial import BROADCAST_LIMIT, cell_side_for
from geodemand.operators.stored import stored

#: Smaller distances count as none, and equal ones differ by no more.
TOLERANCE = 1e-9


def _distance(px: Column, py: Column, e: Column) -> Column:
    """Planar distance from a point to the line segment ``e``."""
    dx, dy = e.x2 - e.x1, e.y2 - e.y1
    length = dx * dx + dy * dy
    along = F.when(length > 0, ((px - e.x1) * dx + (py - e.y1) * dy) / length).otherwise(0.0)
    at = F.greatest(F.lit(0.0), F.least(F.lit(1.0), along))
    return F.hypot(px - e.x1 - at * dx, py - e.y1 - at * dy)


def _grid(value: Column, side: float) -> Column:
    """Cell number of ``value`` on the grid ``level``, whose cells are 2 to that power times ``side`` wide."""
    return F.floor(value / (F.pow(F.lit(2.0), "level") * side))


def _window(cells: DataFrame, side: float) -> DataFrame:
    """Each of ``cells`` with the nine cells around its middle on the grid ``level``."""
    middle = {c: (F.col(c) + 0.5) * side for c in ("cx", "cy")}
    around = F.explode(F.sequence(F.lit(-1), F.lit(1)))
    across = cells.withColumn("i", around).withColumn("gx", _grid(middle["cx"], side) + F.col("i"))
    return across.withColumn("j", around).withColumn("gy", _grid(middle["cy"], side) + F.col("j")).drop("i", "j")


def nearby_edges(cells: DataFrame, edges: DataFrame, side: float) -> DataFrame:
    """``cells`` (``cx``, ``cy``) with ``edges``, those that may be nearest to a point of the cell."""
    width = lambda rows, *columns: rows.agg(*(f(c) for c in columns for f in (F.min, F.max))).first()
    x0, x1, y0, y1 = width(cells, "cx", "cy")
    if x0 is None:
        return cells.withColumn("edges", F.array().cast("array<struct<key:bigint,x1:double,y1:double,x2:double,y2:double>>"))
    ex0, ex1, ey0, ey1 = width(edges, "x1", "y1")
    span = max(x1 + 1, ex1 / side) - min(x0, ex0 / side), max(y1 + 1, ey1 / side) - min(y0, ey0 / side)
    coarsest = math.ceil(math.log2(max(*span, 1))) + 1
    levels = lambda last: F.explode(F.sequence(F.lit(0), F.lit(last))).alias("level")

    corners = edges.select("x1", "y1", levels(coarsest)).select("level", _grid(F.col("x1"), side).alias("gx"), _grid(F.col("y1"), side).alias("gy"))
    seen = _window(cells.select("*", levels(coarsest)), side).join(corners.distinct(), ["level", "gx", "gy"], "left_semi")
    # A corner among the nine cells is less than three cell widths away; a window of four is sure to hold what is nearer.
    sure = seen.groupBy("cx", "cy").agg((F.min("level") + 2).alias("level")).persist()

    ends = lambda a, b: F.sequence(_grid(F.least(a, b), side), _grid(F.greatest(a, b), side))
    segment = F.struct(F.col("key").cast("bigint").alias("key"), "x1", "y1", "x2", "y2").alias("e")
    gridded = (
        edges.select("*", levels(coarsest + 2))
        .join(sure.select("level").distinct(), "level", "left_semi")
        .select("level", segment, F.explode(ends("x1", "x2")).alias("gx"), ends("y1", "y2").alias("gys"))
        .select("level", "e", "gx", F.explode("gys").alias("gy"))
    )
    middle = [(F.col(c) + 0.5) * side for c in ("cx", "cy")]
    spare = side * 2**0.5 + 2 * TOLERANCE  # a point may be half a diagonal nearer, its nearest edge half a diagonal farther
    near = F.filter("far", lambda x: x.d <= F.array_min("far").d + spare)
    return (
        _window(sure, side)
        .join(gridded, ["level", "gx", "gy"])
        .groupBy("cx", "cy")
        .agg(F.collect_set("e").alias("edges"))
        .withColumn("far", F.transform("edges", lambda e: F.struct(_distance(*middle, e).alias("d"), e.alias("e"))))
        .select("cx", "cy", F.transform(near, lambda x: x.e).alias("edges"))
    )


def nearest_polygon(points: DataFrame, edges: DataFrame, inside: str, lon: str = "longitude", lat: str = "latitude") -> DataFrame:
    """``points`` with ``key`` and ``distance`` of the nearest polygon, in degrees.

    ``edges`` are those of all rings; a point in a hole is as far away as the
    hole's edge. Column ``inside`` of ``points`` is the smallest key of a polygon
    that holds the point, if any: its distance is 0. Of equally near polygons the
    smallest key is taken. Both new columns are null for points without
    coordinates, and for all points if there are no edges.
    """
    nothing = [F.lit(None).cast("bigint").alias("key"), F.lit(None).cast("double").alias("distance")]
    if edges.isEmpty():
        return points.select("*", *nothing)
    side = cell_side_for(edges)
    # The points are read for their cells, and again to be measured.
    placed = stored(points.withColumns({"cx": F.floor(F.col(lon) / side), "cy": F.floor(F.col(lat) / side)}))
    known = F.coalesce((F.abs(lon) < float("inf")) & (F.abs(lat) < float("inf")), F.lit(False))  # not for NaN either
    cells = placed.where(known).select("cx", "cy").distinct().persist()
    near = nearby_edges(cells, edges, side).persist()
    if (near.agg(F.sum(F.size("edges"))).first()[0] or 0) <= BROADCAST_LIMIT:
        near = F.broadcast(near)
    own = F.when(F.col(inside).isNotNull(), F.array(F.struct(F.lit(0.0).alias("d"), F.col(inside).cast("bigint").alias("key"))))

    def measured(e: Column) -> Column:
        d = _distance(F.col(lon), F.col(lat), e)
        return F.struct(F.when(d < TOLERANCE, 0.0).otherwise(d).alias("d"), e.key.cast("bigint").alias("key"))

    far = placed.where(known).join(near, ["cx", "cy"]).withColumn(
        "far", F.concat(F.transform("edges", measured), F.coalesce(own, F.array().cast("array<struct<d:double,key:bigint>>")))
    )
    least = far.withColumn("distance", F.array_min("far").d)
    nearest = F.array_min(F.transform(F.filter("far", lambda x: x.d <= F.col("distance") + TOLERANCE), lambda x: x.key))
    return least.select(*points.columns, nearest.alias("key"), "distance").union(placed.where(~known).select(*points.columns, *nothing))
