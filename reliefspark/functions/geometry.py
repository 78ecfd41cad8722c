"""Geometry columns: WKB decoding and planar point-in-polygon tests.

Geometry arrives as WKB in either byte order, optionally as EWKB with an
SRID. Decoding is the one step that runs as Python on the executors (an
Arrow-batched pandas UDF). It also measures polygons and cuts them into grid cells.
Containment and text output are plain Spark expressions over the decoded arrays.

Decoded polygons are ``array<struct<part:int, ring:int, xs:array<double>,
ys:array<double>>>``: one entry per ring, ring 0 of each part being its
outer boundary and later rings its holes.
"""

from __future__ import annotations

import struct
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The decoders travel with the tasks, so executors need not have this
# package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

POINT_TYPE = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])
RING_TYPE = T.StructType([
    T.StructField("part", T.IntegerType()), T.StructField("ring", T.IntegerType()),
    T.StructField("xs", T.ArrayType(T.DoubleType())), T.StructField("ys", T.ArrayType(T.DoubleType())),
])
RINGS_TYPE = T.ArrayType(RING_TYPE)

_SRID_FLAG = 0x20000000
_M_FLAG = 0x40000000
_Z_FLAG = 0x80000000


def _header(buf: bytes, pos: int) -> tuple[str, int, int, int]:
    """(byte order, base type, dimensions, position after the header)."""
    order = buf[pos]
    if order not in (0, 1):
        raise ValueError("bad byte order")
    end = "<" if order == 1 else ">"
    (code,) = struct.unpack_from(end + "I", buf, pos + 1)
    pos += 5
    dims = 2 + bool(code & _Z_FLAG) + bool(code & _M_FLAG)
    if code & _SRID_FLAG:
        pos += 4
    base = code & 0x0FFFFFFF
    if base >= 1000:
        extra = base // 1000
        dims = 2 + (extra in (1, 3)) + (extra in (2, 3))
        base %= 1000
    return end, base, dims, pos


def _coords(buf: bytes, pos: int, end: str, n: int, dims: int) -> tuple[np.ndarray, int]:
    size = n * dims * 8
    if pos + size > len(buf):
        raise ValueError("truncated")
    arr = np.frombuffer(buf, dtype=end + "f8", count=n * dims, offset=pos).reshape(n, dims)
    return arr, pos + size


def parse_point(buf: bytes | None) -> tuple[float, float] | None:
    """(x, y) of a WKB/EWKB point; None when missing, unreadable or empty."""
    if buf is None:
        return None
    try:
        end, base, dims, pos = _header(buf, 0)
        if base != 1:
            return None
        xy, _ = _coords(buf, pos, end, 1, dims)
        x, y = float(xy[0, 0]), float(xy[0, 1])
        if np.isnan(x) or np.isnan(y):
            return None
        return x, y
    except (ValueError, struct.error, IndexError):
        return None


def _polygon_rings(buf: bytes, pos: int, end: str, dims: int, part: int, out: list) -> int:
    (nrings,) = struct.unpack_from(end + "I", buf, pos)
    pos += 4
    for r in range(nrings):
        (npts,) = struct.unpack_from(end + "I", buf, pos)
        pos += 4
        xy, pos = _coords(buf, pos, end, npts, dims)
        out.append({"part": part, "ring": r, "xs": xy[:, 0].tolist(), "ys": xy[:, 1].tolist()})
    return pos


def parse_polygons(buf: bytes | None) -> list | None:
    """Rings of a WKB/EWKB polygon or multipolygon; None when missing,
    unreadable or of another type."""
    if buf is None:
        return None
    try:
        end, base, dims, pos = _header(buf, 0)
        out: list = []
        if base == 3:
            _polygon_rings(buf, pos, end, dims, 0, out)
        elif base == 6:
            (nparts,) = struct.unpack_from(end + "I", buf, pos)
            pos += 4
            for p in range(nparts):
                pend, pbase, pdims, pos = _header(buf, pos)
                if pbase != 3:
                    return None
                pos = _polygon_rings(buf, pos, pend, pdims, p, out)
        else:
            return None
        return out or None
    except (ValueError, struct.error, IndexError):
        return None


def _point_batch(blobs: pd.Series) -> pd.DataFrame:
    """WKB point -> struct(x, y); unreadable blobs give a null struct's fields."""
    parsed = [parse_point(b) for b in blobs]
    return pd.DataFrame({"x": [p[0] if p else None for p in parsed],
                         "y": [p[1] if p else None for p in parsed]})


def _polygons_batch(blobs: pd.Series) -> pd.Series:
    """WKB polygon or multipolygon -> array of rings (null if unreadable)."""
    return pd.Series([parse_polygons(b) for b in blobs])


#: Sides of the grid cells that polygons are cut into, each a whole multiple of the next.
CELL_SIZES = (4.0, 1.0, 0.25)
#: A polygon is first cut into the smallest cells of which its bounding box meets at most this many, or into the largest there are.
FIRST_CELLS = 64
_EDGE_TYPE = T.StructType([T.StructField(c, T.DoubleType()) for c in ("x1", "y1", "x2", "y2")])
CELLS_TYPE = T.ArrayType(T.StructType([
    T.StructField("level", T.IntegerType()), T.StructField("cx", T.LongType()), T.StructField("cy", T.LongType()),
    T.StructField("rings", T.ArrayType(T.StructType([
        T.StructField("part", T.IntegerType()), T.StructField("ring", T.IntegerType()),
        T.StructField("edges", T.ArrayType(_EDGE_TYPE))])))]))
SHAPE_TYPE = T.StructType([T.StructField("area", T.DoubleType()), T.StructField("cells", CELLS_TYPE)])


class _Edges:
    """The edges of a polygon's closed rings, ring by ring, as columns x1, y1, x2, y2, part and ring."""

    def __init__(self, table: np.ndarray):
        self.table = table
        self.x1, self.y1, self.x2, self.y2 = table[:4]
        new = np.any(table[4:, 1:] != table[4:, :-1], axis=0)
        self.starts = np.concatenate([[0], np.flatnonzero(new) + 1])  # of each ring
        self.part, self.ring = table[4:, self.starts]

    @classmethod
    def of(cls, rings: list) -> _Edges | None:
        own = []
        for r in rings:
            if len(r["xs"]) >= 4:
                xs, ys = np.array(r["xs"]), np.array(r["ys"])
                kind = np.full((2, len(xs) - 1), [[r["part"]], [r["ring"]]])
                own.append(np.concatenate([[xs[:-1], ys[:-1], xs[1:], ys[1:]], kind]))
        return cls(np.concatenate(own, axis=1)) if own else None

    def classify(self, cx: np.ndarray, cy: np.ndarray, size: float) -> tuple[np.ndarray, np.ndarray]:
        """(whether each cell lies wholly inside the polygon, which edges matter for the points of each cell
        on the border). A ray from a point in the cell toward +x can cross no other edge of its parts."""
        hair = size * 1e-6  # so that rounding can't drop an edge
        x0, y0 = cx[:, None] * size - hair, cy[:, None] * size - hair
        x1, y1 = (cx[:, None] + 1) * size + hair, (cy[:, None] + 1) * size + hair
        in_rows = ((np.maximum(self.y1, self.y2) >= y0) & (np.minimum(self.y1, self.y2) <= y1)
                   & (np.maximum(self.x1, self.x2) >= x0))
        dx, dy = self.x2 - self.x1, self.y2 - self.y1
        sides = np.stack([dx * (y - self.y1) - dy * (x - self.x1) for x in (x0, x1) for y in (y0, y1)])
        meets = in_rows & (np.minimum(self.x1, self.x2) <= x1) & (sides.min(axis=0) <= 0) & (sides.max(axis=0) >= 0)

        mx, my = (x0 + x1) / 2, (y0 + y1) / 2
        with np.errstate(divide="ignore", invalid="ignore"):
            crossed = ((self.y1 > my) != (self.y2 > my)) & (mx < dx * (my - self.y1) / dy + self.x1)
        around = np.add.reduceat(crossed, self.starts, axis=1, dtype=np.int64) % 2 == 1  # per cell and ring
        near = np.logical_or.reduceat(meets, self.starts, axis=1)
        inside, matters = np.zeros(len(cx), dtype=bool), np.zeros_like(meets)
        per_ring = np.diff(np.append(self.starts, len(self.x1)))
        for part in np.unique(self.part):
            own = self.part == part
            border = near[:, own].any(axis=1)
            inside |= ~border & around[:, own & (self.ring == 0)].any(axis=1) & ~around[:, own & (self.ring > 0)].any(axis=1)
            matters |= border[:, None] & np.repeat(own, per_ring) & in_rows
        return inside, matters


def _ring_edges(table: np.ndarray) -> list:
    """Edges as rows, grouped by part and ring."""
    out: dict = {}
    for x1, y1, x2, y2, part, ring in table.T.tolist():
        out.setdefault((int(part), int(ring)), []).append({"x1": x1, "y1": y1, "x2": x2, "y2": y2})
    return [{"part": p, "ring": r, "edges": edges} for (p, r), edges in out.items()]


def cover(rings: list) -> list:
    """Grid cells that together hold every point of a polygon, once each.

    Cells wholly inside are as large as they can be and have no rings: all their points are
    in the polygon. Cells on the border are of the smallest size and hold only the edges
    that a test of their points needs.
    """
    edges = _Edges.of(rings)
    if edges is None:
        return []
    low = np.minimum(edges.x1, edges.x2).min(), np.minimum(edges.y1, edges.y2).min()
    high = np.maximum(edges.x1, edges.x2).max(), np.maximum(edges.y1, edges.y2).max()
    for level in reversed(range(len(CELL_SIZES))):
        first, last = (np.floor(np.array(p) / CELL_SIZES[level]).astype(np.int64) for p in (low, high))
        if np.prod(last - first + 1) <= FIRST_CELLS:
            break
    cx, cy = (a.ravel() for a in np.meshgrid(np.arange(first[0], last[0] + 1), np.arange(first[1], last[1] + 1)))
    out, todo = [], [(level, cx, cy, edges)]
    while todo:
        level, cx, cy, edges = todo.pop()
        most = max(1, 2_000_000 // len(edges.x1))  # cells compared with all edges at once
        if len(cx) > most:
            todo.append((level, cx[most:], cy[most:], edges))
            cx, cy = cx[:most], cy[:most]
        inside, matters = edges.classify(cx, cy, CELL_SIZES[level])
        for i in range(len(cx)):
            cell = {"level": level, "cx": int(cx[i]), "cy": int(cy[i])}
            if inside[i]:
                out.append({**cell, "rings": None})
            elif matters[i].any() and level + 1 == len(CELL_SIZES):
                out.append({**cell, "rings": _ring_edges(edges.table[:, matters[i]])})
            elif matters[i].any():
                n = round(CELL_SIZES[level] / CELL_SIZES[level + 1])
                inner = [a.ravel() for a in np.meshgrid(cx[i] * n + np.arange(n), cy[i] * n + np.arange(n))]
                todo.append((level + 1, *inner, _Edges(edges.table[:, matters[i]])))
    return out


def planar_area(rings: list) -> float:
    """Area of a polygon's outer rings less that of its holes (shoelace formula)."""
    total = 0.0
    for r in rings:
        if len(r["xs"]) >= 4:
            xs, ys = np.array(r["xs"]), np.array(r["ys"])
            own = abs(float(np.sum(xs[:-1] * ys[1:] - xs[1:] * ys[:-1]))) / 2
            total += own if r["ring"] == 0 else -own
    return total


def _shape_batch(rings: pd.Series) -> pd.DataFrame:
    """Rings of a polygon -> its area and the cells that cover it; both null if there are none."""
    return pd.DataFrame({"area": [planar_area(r) if r else None for r in rings],
                         "cells": [cover(r) if r else None for r in rings]})


# The decoders are deterministic, but are declared nondeterministic so that
# the optimizer keeps one evaluation per row where they are projected: a
# filter on the decoded value would otherwise be pushed below the projection
# with its own copy of the Python call, decoding every blob twice.
decode_point = F.pandas_udf(_point_batch, POINT_TYPE).asNondeterministic()
decode_polygons = F.pandas_udf(_polygons_batch, RINGS_TYPE).asNondeterministic()
shape = F.pandas_udf(_shape_batch, SHAPE_TYPE).asNondeterministic()


def point(col: str | Column) -> Column:
    """Decoded point struct(x, y); both fields are null when the blob is
    missing or unreadable, so test ``p.x`` rather than the struct."""
    return decode_point(F.col(col) if isinstance(col, str) else col)


def _crossings_odd(edges: Column, px: Column, py: Column) -> Column:
    """Even-odd test: whether a ray from (px, py) toward +x crosses an odd number of the edges."""
    def crosses(e):
        straddles = (e["y1"] > py) != (e["y2"] > py)
        return F.when(straddles, px < (e["x2"] - e["x1"]) * (py - e["y1"]) / (e["y2"] - e["y1"]) + e["x1"]).otherwise(F.lit(False))
    return F.size(F.filter(edges, crosses)) % 2 == 1


def _on_an_edge(edges: Column, px: Column, py: Column) -> Column:
    """Whether (px, py) lies on one of the edges, ends included."""
    def on_edge(e):
        collinear = (e["x2"] - e["x1"]) * (py - e["y1"]) - (e["y2"] - e["y1"]) * (px - e["x1"]) == 0
        return (collinear & px.between(F.least(e["x1"], e["x2"]), F.greatest(e["x1"], e["x2"]))
                & py.between(F.least(e["y1"], e["y2"]), F.greatest(e["y1"], e["y2"])))
    return F.exists(edges, on_edge)


def cell_contains(rings: Column, px: Column, py: Column) -> Column:
    """Whether a point of a cell made by ``cover`` lies in the polygon: always if the cell has no rings,
    else strictly inside some part's outer ring and neither inside nor on any of that part's
    holes. Points on the boundary are outside."""
    def part_contains(p):
        outer = F.exists(rings, lambda r: (r["part"] == p) & (r["ring"] == 0)
                         & _crossings_odd(r["edges"], px, py) & ~_on_an_edge(r["edges"], px, py))
        hole = F.exists(rings, lambda r: (r["part"] == p) & (r["ring"] > 0)
                        & (_crossings_odd(r["edges"], px, py) | _on_an_edge(r["edges"], px, py)))
        return outer & ~hole
    return rings.isNull() | F.exists(F.array_distinct(F.transform(rings, lambda r: r["part"])), part_contains)


def point_wkt(p: Column) -> Column:
    """``POINT (x y)`` text of a decoded point."""
    return F.when(p["x"].isNotNull(), F.concat(F.lit("POINT ("), p["x"].cast("string"), F.lit(" "), p["y"].cast("string"), F.lit(")")))


def _ring_wkt(r: Column) -> Column:
    coords = F.transform(r["xs"], lambda x, i: F.concat(x.cast("string"), F.lit(" "), F.get(r["ys"], i).cast("string")))
    return F.concat(F.lit("("), F.array_join(coords, ", "), F.lit(")"))


def polygons_wkt(rings: Column) -> Column:
    """``MULTIPOLYGON`` text of decoded polygons (one entry per part)."""
    parts = F.array_distinct(F.transform(rings, lambda r: r["part"]))
    part_txt = F.transform(parts, lambda p: F.concat(F.lit("("), F.array_join(
        F.transform(F.filter(rings, lambda r: r["part"] == p), _ring_wkt), ", "), F.lit(")")))
    return F.when(rings.isNotNull(), F.concat(F.lit("MULTIPOLYGON ("), F.array_join(part_txt, ", "), F.lit(")")))
