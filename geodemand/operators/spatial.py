"""Point-in-polygon work as Spark plans.

Zones are decoded once from WKB into rings (``zone_rings``), rings into edges
(``ring_edges``), and edges into a *grid index*: the plane is cut into square
cells whose side is a power of two in degrees, so ``floor(x / side)`` is exact.
Each cell lists, by ascending zone key, the zones that may contain its points:

* an *interior* cell of a zone touches none of its edges, so every point in
  the cell is strictly inside that zone and needs no test;
* a *boundary* cell carries the zone edges a ray from the cell towards +x can
  meet: those overlapping the cell's latitude band that end at or right of the
  cell.

``locate_points`` equi-joins points to the index on the cell and keeps the
first candidate that is interior or passes the even-odd ray test with the
point on no edge. A point on an edge or vertex is not inside; holes follow from
the even-odd rule. Each part of a multi-part zone is a candidate of its own, so
parts may overlap. Each point meets at most one
index row, so the join needs no aggregate afterwards and also works on
streams.

The index grows with the zone table, not with the orders. Its size is measured
before it is broadcast; beyond ``BROADCAST_LIMIT`` entries both sides
are shuffled on the cell instead (adaptive execution splits hot cells).
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geodemand.functions import wkb
from geodemand.functions.wkb import RING_SCHEMA, rings_from_batches
from geodemand.functions.shipping import ship_by_value

# Default cell side: 2^-8 degree, about 430 m at the equator; ``None`` lets
# ``cell_side_for`` pick one from the zones' size.
DEFAULT_CELL = None
# Cells per typical zone side when the cell side is chosen from the data.
CELLS_PER_ZONE = 4
# Largest index that is broadcast, in candidates and their edges (about 32 bytes each).
BROADCAST_LIMIT = 4_000_000

EDGE_STRUCT = "struct<x1:double,y1:double,x2:double,y2:double>"


def zone_rings(geo: DataFrame, key: str = "objectid", geometry: str = "geometry") -> DataFrame:
    """Decode WKB polygons: one row per ring (key, part, ring, stored_points, xs, ys)."""
    ship_by_value(wkb)
    src = geo.select(F.col(key).cast("bigint").alias("key"), F.col(geometry).alias("geometry"))
    return src.mapInPandas(rings_from_batches, RING_SCHEMA)


def ring_edges(rings: DataFrame) -> DataFrame:
    """One row per ring edge: key, part, ring, x1, y1, x2, y2."""
    seg = F.expr(
        "transform(sequence(0, size(xs) - 2), i -> "
        "named_struct('x1', xs[i], 'y1', ys[i], 'x2', xs[i + 1], 'y2', ys[i + 1]))"
    )
    return (
        rings.where(F.size("xs") >= 2)
        .select("key", "part", "ring", F.explode(seg).alias("e"))
        .select("key", "part", "ring", "e.x1", "e.y1", "e.x2", "e.y2")
    )


def geometry_summary(rings: DataFrame) -> DataFrame:
    """Per key: parts, rings, stored vertices and bounding box."""
    return rings.groupBy("key").agg(
        F.coalesce(F.max("part") + 1, F.lit(0)).cast("int").alias("parts"),
        F.count("ring").cast("int").alias("rings"),
        F.sum("stored_points").cast("int").alias("vertices"),
        F.min(F.array_min("xs")).alias("min_lon"),
        F.min(F.array_min("ys")).alias("min_lat"),
        F.max(F.array_max("xs")).alias("max_lon"),
        F.max(F.array_max("ys")).alias("max_lat"),
    )


def area_centroids(rings: DataFrame) -> DataFrame:
    """Planar area and area-weighted centroid per key.

    Ring 0 of each part is its outer ring, later rings are holes. Ring areas
    are taken positive whatever the winding; holes weigh negative. Sums are
    taken relative to the key's first vertex to keep precision. A key without
    rings has area 0 and no centroid.
    """
    origin = (
        rings.where((F.col("part") == 0) & (F.col("ring") == 0))
        .select("key", F.get("xs", F.lit(0)).alias("ox"), F.get("ys", F.lit(0)).alias("oy"))
    )
    # Shoelace terms per edge, on coordinates shifted to the origin.
    terms = F.expr(
        "aggregate(sequence(0, size(xs) - 2), "
        "named_struct('a', 0D, 'mx', 0D, 'my', 0D), (acc, i) -> "
        "named_struct("
        "'a', acc.a + ((xs[i] - ox) * (ys[i + 1] - oy) - (xs[i + 1] - ox) * (ys[i] - oy)), "
        "'mx', acc.mx + ((xs[i] - ox) + (xs[i + 1] - ox)) * "
        "((xs[i] - ox) * (ys[i + 1] - oy) - (xs[i + 1] - ox) * (ys[i] - oy)), "
        "'my', acc.my + ((ys[i] - oy) + (ys[i + 1] - oy)) * "
        "((xs[i] - ox) * (ys[i + 1] - oy) - (xs[i + 1] - ox) * (ys[i] - oy))))"
    )
    per_ring = (
        rings.join(origin, "key", "left")
        .select("key", "ring", "ox", "oy", F.when(F.size("xs") >= 2, terms).alias("t"))
        .select(
            "key",
            "ox",
            "oy",
            # Outer rings add, holes subtract; each ring's sign is normalised
            # by its own winding so both windings count the same.
            F.when(F.col("ring") == 0, F.lit(1.0)).otherwise(F.lit(-1.0)).alias("w"),
            F.signum("t.a").alias("s"),
            (F.abs("t.a") / 2).alias("area"),
            (F.col("t.mx") / 6).alias("mx"),
            (F.col("t.my") / 6).alias("my"),
        )
    )
    return (
        per_ring.groupBy("key")
        .agg(
            F.coalesce(F.sum(F.col("w") * F.col("area")), F.lit(0.0)).alias("area"),
            F.sum(F.col("w") * F.col("s") * F.col("mx")).alias("mx"),
            F.sum(F.col("w") * F.col("s") * F.col("my")).alias("my"),
            F.first("ox").alias("ox"),
            F.first("oy").alias("oy"),
        )
        .select(
            "key",
            "area",
            F.when(F.col("area") != 0, F.col("mx") / F.col("area") + F.col("ox")).alias("centroid_lon"),
            F.when(F.col("area") != 0, F.col("my") / F.col("area") + F.col("oy")).alias("centroid_lat"),
        )
    )


def split_at_vertices(edges: DataFrame) -> DataFrame:
    """The same lines, cut wherever a vertex lies on an edge.

    Where one long edge runs along two shorter ones, it becomes two edges that
    match them. Edges meet vertices on grid cells, and lose their direction.
    """
    side = cell_side_for(edges)
    corners = (
        edges.select(F.col("x1").alias("x"), F.col("y1").alias("y"))
        .union(edges.select("x2", "y2"))
        .distinct()
        .select("x", "y", _cell(F.col("x"), side).alias("cx"), _cell(F.col("y"), side).alias("cy"))
    )
    edge = ["key", "part", "ring", "x1", "y1", "x2", "y2"]
    pieces = F.expr("transform(sequence(1, size(at) - 1), i -> struct(at[i - 1] AS p, at[i] AS q))")
    return (
        edges.select(*edge, F.explode(_cells("x1", "x2", side)).alias("cx"), _cells("y1", "y2", side).alias("cys"))
        .select(*edge, "cx", F.explode("cys").alias("cy"))
        .join(corners, ["cx", "cy"])
        .where(F.expr(_on_edge("x", "y").replace("e.", "")))
        .groupBy(*edge)
        .agg(F.array_sort(F.collect_set(F.struct("x", "y"))).alias("at"))
        .where(F.size("at") > 1)
        .select("key", "part", "ring", F.explode(pieces).alias("s"))
        .select("key", "part", "ring", F.col("s.p.x").alias("x1"), F.col("s.p.y").alias("y1"),
                F.col("s.q.x").alias("x2"), F.col("s.q.y").alias("y2"))
    )


def union_boundary_edges(edges: DataFrame) -> DataFrame:
    """Boundary edges of the union of polygons that share edges vertex for vertex.

    An edge present in two pieces (in either direction) is interior to their
    union and cancels; what is left is the union's boundary, for which the
    even-odd rule gives union membership. Output keyed 0.
    """
    a = F.struct(F.col("x1").alias("x"), F.col("y1").alias("y"))
    b = F.struct(F.col("x2").alias("x"), F.col("y2").alias("y"))
    norm = edges.select(F.least(a, b).alias("p"), F.greatest(a, b).alias("q"))
    return (
        norm.groupBy("p", "q")
        .count()
        .where(F.col("count") % 2 == 1)
        .select(
            F.lit(0).cast("bigint").alias("key"),
            F.lit(0).alias("part"),
            F.lit(0).alias("ring"),
            F.col("p.x").alias("x1"),
            F.col("p.y").alias("y1"),
            F.col("q.x").alias("x2"),
            F.col("q.y").alias("y2"),
        )
    )


def cell_side_for(edges: DataFrame, cells_per_zone: int | None = CELLS_PER_ZONE) -> float:
    """A power-of-two cell side near 1/``cells_per_zone`` of the median zone extent.

    With None, a zone gets about as many cells as it has edges, so the edges
    that a point is tested against grow only with the square root of their
    number. Powers of two keep ``floor(x / side)`` exact for binary doubles.
    """
    across = F.sqrt(F.count(F.lit(1))) if cells_per_zone is None else F.lit(cells_per_zone)
    extent = F.greatest(
        F.max(F.greatest("x1", "x2")) - F.min(F.least("x1", "x2")),
        F.max(F.greatest("y1", "y2")) - F.min(F.least("y1", "y2")),
    )
    sides = edges.groupBy("key").agg((extent / across).alias("side"))
    row = sides.agg(F.percentile_approx("side", 0.5, 1000).alias("m")).first()
    median = row["m"] if row and row["m"] and row["m"] > 0 else 1.0 / CELLS_PER_ZONE
    return 2.0 ** math.floor(math.log2(median))


def _cell(c: Column, side: float) -> Column:
    return F.floor(c / F.lit(side)).cast("bigint")


def _cells(a: str, b: str, side: float) -> Column:
    """All cell numbers from ``a`` to ``b``, whichever is less."""
    return F.sequence(_cell(F.least(a, b), side), _cell(F.greatest(a, b), side))


def _crossing(px: Column | str, py: Column | str) -> str:
    """SQL lambda body: edge e is crossed by the ray from (px, py) towards +x."""
    return (
        f"((e.y1 > {py}) != (e.y2 > {py})) AND "
        f"(((e.x2 - e.x1) * ({py} - e.y1) - (e.y2 - e.y1) * ({px} - e.x1) > 0) = (e.y2 > e.y1))"
    )


def _on_edge(px: str, py: str) -> str:
    """SQL lambda body: point (px, py) lies on edge e (vertices included)."""
    # The latitude comes first: it rules out most edges at the least cost.
    return (
        f"{py} BETWEEN least(e.y1, e.y2) AND greatest(e.y1, e.y2) AND "
        f"{px} BETWEEN least(e.x1, e.x2) AND greatest(e.x1, e.x2) AND "
        f"(e.x2 - e.x1) * ({py} - e.y1) - (e.y2 - e.y1) * ({px} - e.x1) = 0"
    )


@dataclass
class ZoneIndex:
    """Grid index over zones: cell -> candidate zones sorted by key.

    ``entries`` counts the candidates of all cells and their edges. An index of
    more than ``broadcast_limit`` is joined by shuffling both sides on the cell.
    """

    cells: DataFrame
    side: float
    entries: int
    broadcast_limit: int = BROADCAST_LIMIT

    @property
    def broadcastable(self) -> bool:
        return self.entries <= self.broadcast_limit


def build_index(
    edges: DataFrame,
    labels: DataFrame | None = None,
    side: float | None = DEFAULT_CELL,
    label_columns: tuple[str, ...] = (),
    cells_per_zone: int | None = CELLS_PER_ZONE,
) -> ZoneIndex:
    """Build the grid index from zone edges (key, part, x1, y1, x2, y2).

    ``labels`` (key plus ``label_columns``) are carried into each candidate so
    the lookup needs no second join. The index is materialised with
    ``cache`` and sized with one small job, which decides how it is joined.
    With ``side`` None the cell side is chosen from the zones' size (see
    ``cell_side_for``).
    """
    # Every branch below reads the edges; decode them once.
    edges = edges.select("key", "part", "x1", "y1", "x2", "y2").cache()
    if side is None:
        side = cell_side_for(edges, cells_per_zone)
    zone = ["key", "part"]
    e = edges.select(
        *zone,
        "x1",
        "y1",
        "x2",
        "y2",
        F.least("x1", "x2").alias("minx"),
        F.greatest("x1", "x2").alias("maxx"),
        F.least("y1", "y2").alias("miny"),
        F.greatest("y1", "y2").alias("maxy"),
    )
    bbox = e.groupBy(*zone).agg(
        F.min("minx").alias("bx0"), F.max("maxx").alias("bx1"),
        F.min("miny").alias("by0"), F.max("maxy").alias("by1"),
    )
    zone_cells = bbox.select(
        *zone,
        F.explode(F.sequence(_cell(F.col("bx0"), side), _cell(F.col("bx1"), side))).alias("cx"),
        F.sequence(_cell(F.col("by0"), side), _cell(F.col("by1"), side)).alias("cys"),
    ).select(*zone, "cx", F.explode("cys").alias("cy"))

    # Cells whose half-open box meets an edge's bounding box.
    touched = (
        e.select(
            *zone,
            F.explode(_cells("x1", "x2", side)).alias("cx"),
            _cells("y1", "y2", side).alias("cys"),
        )
        .select(*zone, "cx", F.explode("cys").alias("cy"))
        .distinct()
    )
    # A cell needs only the edges that reach into its row of cells.
    in_rows = e.withColumn("cy", F.explode(_cells("y1", "y2", side)))

    # Cells no edge touches lie wholly inside or wholly outside the zone:
    # count the edges a ray from the cell centre crosses.
    free = zone_cells.join(touched, [*zone, "cx", "cy"], "left_anti").select(
        *zone, "cx", "cy",
        ((F.col("cx") + 0.5) * side).alias("px"),
        ((F.col("cy") + 0.5) * side).alias("py"),
    )
    crossed = (
        free.join(in_rows, [*zone, "cy"])
        .where(
            (F.col("miny") <= F.col("py")) & (F.col("maxy") > F.col("py"))
            & F.expr(_crossing("px", "py").replace("e.", ""))
        )
        .groupBy(*zone, "cx", "cy")
        .count()
        .where(F.col("count") % 2 == 1)
        .select(*zone, "cx", "cy", F.lit(True).alias("interior"),
                F.array().cast(f"array<{EDGE_STRUCT}>").alias("edges"))
    )

    # Boundary cells keep the edges of their latitude band that reach the cell.
    band = (
        touched.join(in_rows, [*zone, "cy"])
        .where(F.col("maxx") >= F.col("cx") * side)
        .groupBy(*zone, "cx", "cy")
        .agg(F.collect_list(F.struct("x1", "y1", "x2", "y2")).alias("edges"))
        .select(*zone, "cx", "cy", F.lit(False).alias("interior"), "edges")
    )

    per_zone = crossed.unionByName(band)
    if labels is not None and label_columns:
        per_zone = per_zone.join(labels.select("key", *label_columns), "key", "left")
    cand = F.struct(*zone, "interior", *label_columns, "edges")
    cells = (
        per_zone.groupBy("cx", "cy")
        .agg(F.sort_array(F.collect_list(cand)).alias("candidates"))
        .cache()
    )
    entries = cells.agg(F.sum(F.expr("aggregate(candidates, 0L, (n, c) -> n + 1 + size(c.edges))"))).first()[0]
    edges.unpersist()
    return ZoneIndex(cells=cells, side=side, entries=int(entries or 0))


def locate_points(
    points: DataFrame,
    index: ZoneIndex,
    lon: str = "longitude",
    lat: str = "latitude",
    hit: str = "_zone",
) -> DataFrame:
    """Left-join points to the first zone strictly containing them.

    Adds struct column ``hit`` (the winning candidate: key, labels) or NULL.
    NULL, NaN and infinite coordinates match nothing.
    """
    x, y = F.col(lon), F.col(lat)
    ok = ~F.isnan(x) & ~F.isnan(y) & (F.abs(x) < float("inf")) & (F.abs(y) < float("inf"))
    cx = F.when(ok, _cell(x, index.side))
    cy = F.when(ok, _cell(y, index.side))
    pts = points.withColumn("_cx", cx).withColumn("_cy", cy)
    cells = index.cells.withColumnRenamed("cx", "_cx").withColumnRenamed("cy", "_cy")
    if index.broadcastable:
        cells = F.broadcast(cells)
    joined = pts.join(cells, ["_cx", "_cy"], "left")
    px, py = f"`{lon}`", f"`{lat}`"
    inside = (
        f"c.interior OR (NOT exists(c.edges, e -> {_on_edge(px, py)}) AND "
        f"aggregate(c.edges, 0, (n, e) -> n + IF({_crossing(px, py)}, 1, 0)) % 2 = 1)"
    )
    first = F.expr(f"try_element_at(filter(candidates, c -> {inside}), 1)")
    return joined.withColumn(hit, first).drop("_cx", "_cy", "candidates")
