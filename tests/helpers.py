"""Helpers shared by the tests: WKB writers and order-insensitive comparison."""

from __future__ import annotations

import datetime as dt
import math
import struct


def wkb_polygon(rings: list[list[tuple[float, float]]], big_endian: bool = False) -> bytes:
    """WKB Polygon from rings given as lists of (x, y); rings are closed here."""
    e = ">" if big_endian else "<"
    out = bytes([0 if big_endian else 1]) + struct.pack(e + "I", 3) + struct.pack(e + "I", len(rings))
    for ring in rings:
        pts = list(ring)
        if pts[0] != pts[-1]:
            pts.append(pts[0])
        out += struct.pack(e + "I", len(pts))
        for x, y in pts:
            out += struct.pack(e + "dd", x, y)
    return out


def wkb_multipolygon(polygons: list[list[list[tuple[float, float]]]], big_endian: bool = False) -> bytes:
    e = ">" if big_endian else "<"
    out = bytes([0 if big_endian else 1]) + struct.pack(e + "I", 6) + struct.pack(e + "I", len(polygons))
    for rings in polygons:
        out += wkb_polygon(rings, big_endian)
    return out


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "tolist") and not isinstance(v, str):
        return tuple(norm(x) for x in v.tolist())
    if hasattr(v, "to_pydatetime"):
        return v.to_pydatetime().replace(tzinfo=None)
    try:
        if v != v:
            return None
    except Exception:
        pass
    return v


def as_bag(rows) -> list:
    return sorted((tuple(norm(x) for x in r) for r in rows), key=repr)
