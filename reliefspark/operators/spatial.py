"""Spatial joins without a geometry engine: points against polygon layers.

Each polygon is cut once into grid cells of several sizes: large ones inside it and small
ones along its border, which hold only the edges near them. A point lies in one cell of each
size, so the join is an equi-join on the cell. It needs no test for points in inner
cells, and an exact even-odd test with on-edge rejection for those near a border. The
polygon side is a bounded lookup layer; adaptive execution broadcasts it when its
measured size is small and otherwise shuffles both sides on the cell key (splitting
hot cells).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reliefspark.functions.geometry import CELL_SIZES, cell_contains, decode_polygons, point, shape


def location_shapes(locations: DataFrame) -> DataFrame:
    """One row per grid cell of each readable geometry column of each location:
    (location_id, name, type_id, created_by, area, level, cx, cy, rings).
    ``area`` is the location's planar area from its first readable geometry
    (poly, else geom), the same on all rows. Each blob is decoded once."""
    decoded = locations.select(F.col("id").alias("location_id"), "name", "type_id", "created_by",
                               shape(decode_polygons(F.col("poly"))).alias("a"), shape(decode_polygons(F.col("geom"))).alias("b"))
    cells = F.concat(*[F.coalesce(F.col(f"{s}.cells"), F.array()) for s in "ab"])
    return decoded.select("location_id", "name", "type_id", "created_by", F.coalesce("a.area", "b.area").alias("area"),
                          F.inline(cells))


def case_points(worksites: DataFrame) -> DataFrame:
    """(worksite_id, x, y) for cases with a readable location."""
    p = worksites.select(F.col("id").alias("worksite_id"), point("location").alias("p"))
    return p.where(F.col("p.x").isNotNull()).select("worksite_id", F.col("p.x").alias("x"), F.col("p.y").alias("y"))


def points_in_shapes(points: DataFrame, shapes: DataFrame, keys: tuple[str, ...] = ("worksite_id",)) -> DataFrame:
    """Distinct (point keys, location) pairs where the location's poly or geom
    contains the point. ``points`` has the key columns plus x and y."""
    cells = F.array(*[F.struct(F.lit(level).alias("level"), F.floor(F.col("x") / size).alias("cx"),
                               F.floor(F.col("y") / size).alias("cy")) for level, size in enumerate(CELL_SIZES)])
    placed = points.select(*keys, "x", "y", F.inline(cells))
    inside = placed.join(shapes, ["level", "cx", "cy"]).where(cell_contains(F.col("rings"), F.col("x"), F.col("y")))
    return inside.select(*keys, "location_id", "name", "type_id", "created_by", "area") \
        .dropDuplicates([*keys, "location_id"])


def smallest_containing(points: DataFrame, locations: DataFrame, keys: tuple[str, ...] = ("worksite_id",)) -> DataFrame:
    """Per point, the containing location with the least area (ties: lowest
    id); points inside none are dropped."""
    hits = points_in_shapes(points, location_shapes(locations), keys)
    best = hits.groupBy(*keys).agg(F.min(F.struct("area", "location_id", "name")).alias("b"))
    return best.select(*keys, F.col("b.location_id").alias("location_id"), F.col("b.name").alias("name"))
