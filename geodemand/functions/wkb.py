"""Well-known-binary polygon decoding.

Zone and city-outline geometries are WKB Polygons or MultiPolygons in either
byte order (x = longitude, y = latitude). Spark has no binary-to-double
function, so this small helper decodes them inside ``mapInPandas`` tasks; all
geometry work after decoding is done with Spark expressions.

Each geometry becomes one row per ring: ``part`` (polygon index), ``ring``
(0 is the outer ring, then holes), ``stored_points`` (points as stored) and the
closed coordinate lists ``xs`` and ``ys`` (the first point is appended when a
ring is not closed).
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pandas as pd

WKB_POLYGON = 3
WKB_MULTIPOLYGON = 6

# Flag bits of extended WKB (PostGIS style) geometry types.
EWKB_Z = 0x80000000
EWKB_M = 0x40000000
EWKB_SRID = 0x20000000

RING_SCHEMA = (
    "key BIGINT, part INT, ring INT, stored_points INT, xs ARRAY<DOUBLE>, ys ARRAY<DOUBLE>"
)


class WKBError(ValueError):
    pass


def _geometry_header(buf: bytes, pos: int) -> tuple[str, int, int, int]:
    """Byte order, base type, coordinate width and the offset after the header."""
    order = buf[pos]
    if order not in (0, 1):
        raise WKBError(f"bad byte order marker {order} at {pos}")
    endian = "<" if order == 1 else ">"
    (gtype,) = struct.unpack_from(endian + "I", buf, pos + 1)
    pos += 5
    dims = 2
    if gtype & EWKB_SRID:
        pos += 4
    if gtype & EWKB_Z:
        dims += 1
    if gtype & EWKB_M:
        dims += 1
    gtype &= 0x0FFFFFFF
    # ISO WKB: 1000s add Z, 2000s add M, 3000s add both.
    iso = gtype // 1000
    if iso in (1, 2):
        dims += 1
    elif iso == 3:
        dims += 2
    return endian, gtype % 1000, dims, pos


def _read_polygon(buf: bytes, pos: int, endian: str, dims: int, part: int, out: list) -> int:
    (nrings,) = struct.unpack_from(endian + "I", buf, pos)
    pos += 4
    if not nrings:
        out.append((part, None, 0, np.empty(0), np.empty(0)))
    for ring in range(nrings):
        (npts,) = struct.unpack_from(endian + "I", buf, pos)
        pos += 4
        coords = np.frombuffer(buf, dtype=endian + "f8", count=npts * dims, offset=pos)
        pos += 8 * npts * dims
        coords = coords.reshape(npts, dims) if npts else coords.reshape(0, dims)
        xs = coords[:, 0].astype(float)
        ys = coords[:, 1].astype(float)
        if npts and (xs[0] != xs[-1] or ys[0] != ys[-1]):
            xs = np.append(xs, xs[0])
            ys = np.append(ys, ys[0])
        out.append((part, ring, npts, xs, ys))
    return pos


def decode_polygons(buf: bytes) -> list[tuple[int, int, int, np.ndarray, np.ndarray]]:
    """Rings of a WKB Polygon or MultiPolygon as (part, ring, points, xs, ys).

    An empty polygon gives one row without a ring number or points.
    """
    buf = bytes(buf)
    endian, gtype, dims, pos = _geometry_header(buf, 0)
    out: list = []
    if gtype == WKB_POLYGON:
        _read_polygon(buf, pos, endian, dims, 0, out)
    elif gtype == WKB_MULTIPOLYGON:
        (nparts,) = struct.unpack_from(endian + "I", buf, pos)
        pos += 4
        for part in range(nparts):
            p_endian, p_type, p_dims, pos = _geometry_header(buf, pos)
            if p_type != WKB_POLYGON:
                raise WKBError(f"multipolygon part of type {p_type}")
            pos = _read_polygon(buf, pos, p_endian, p_dims, part, out)
    else:
        raise WKBError(f"unsupported geometry type {gtype}")
    return out


def rings_from_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """``mapInPandas`` body: (key, geometry) rows to one row per ring.

    A key without any polygon still gives one row, without part and ring.
    """
    nothing = [(None, None, 0, np.empty(0), np.empty(0))]
    for pdf in batches:
        keys, parts, rings, counts, xss, yss = [], [], [], [], [], []
        for key, geom in zip(pdf["key"], pdf["geometry"]):
            for part, ring, npts, xs, ys in (geom is not None and decode_polygons(geom)) or nothing:
                keys.append(key)
                parts.append(part)
                rings.append(ring)
                counts.append(npts)
                xss.append(xs)
                yss.append(ys)
        yield pd.DataFrame(
            {
                "key": pd.Series(keys, dtype="int64"),
                "part": pd.Series(parts, dtype="Int32"),
                "ring": pd.Series(rings, dtype="Int32"),
                "stored_points": pd.Series(counts, dtype="int32"),
                "xs": xss,
                "ys": yss,
            }
        )
