"""The nearest neighbours of many points on the globe, exact at any distance.

Both sides are put into cubes around the unit sphere, so neither the poles nor the date
line need care. Going from one large cube to small ones, pairs of cubes are kept only if
they can still hold a nearest neighbour, judged by the boxes around their points. Once
few others are left for a cube, or it is one of the smallest, its points meet them one by one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reliefspark.session import checkpointed

EARTH_RADIUS_KM = 6371.0088
#: Binary digits of a cube's place on each axis, level by level: from one cube to cubes of 390 m.
LEVELS = (0, 3, 5, 7, 9, 11, 13, 15)
AXES = ("u", "v", "w")
#: Added to bounds on distances (0.6 m), far above what rounding can change.
SLACK = 1e-7
#: More than any distance through the unit sphere.
ANYWHERE = 4.0
#: For each neighbour sought, so many others may be left for a cube of points that isn't divided.
FEW = 8


def distance_km(x1: Column, y1: Column, x2: Column, y2: Column) -> Column:
    """Great-circle distance between two longitudes and latitudes in degrees."""
    half = F.pow(F.sin(F.radians(y2 - y1) / 2), 2) \
        + F.cos(F.radians(y1)) * F.cos(F.radians(y2)) * F.pow(F.sin(F.radians(x2 - x1) / 2), 2)
    return F.asin(F.least(F.sqrt(half), F.lit(1.0))) * 2 * EARTH_RADIUS_KM


def _in_cubes(points: DataFrame) -> DataFrame:
    """``points`` (with x and y) with their places on the unit sphere and their smallest cube."""
    lon, lat = F.radians("x"), F.radians("y")
    side = 1 << LEVELS[-1]
    placed = points.withColumns({"u": F.cos(lat) * F.cos(lon), "v": F.cos(lat) * F.sin(lon), "w": F.sin(lat)})
    u, v, w = (F.least(F.floor((F.col(a) + 1) * (side / 2)), F.lit(side - 1)) for a in AXES)
    return placed.where(~F.isnan("u") & ~F.isnan("w")).withColumn(
        "cube", F.shiftleft(u, 40) + F.shiftleft(v, 20) + w)


def _cube_at(cube: Column, digits: int) -> Column:
    """The cube of the level with so many digits that holds a smallest cube."""
    field = (1 << digits) - 1
    return F.shiftright(cube, LEVELS[-1] - digits).bitwiseAND(F.lit(field << 40 | field << 20 | field))


def _boxes(points: DataFrame, side: str, above: int, digits: int) -> DataFrame:
    """(above, cube, n, least and most on each axis) of the points in each cube of one level, with the
    cube of the level above; names end in ``side``."""
    in_cubes = points.groupBy(_cube_at(F.col("cube"), above).alias(f"above_{side}"),
                              _cube_at(F.col("cube"), digits).alias(f"cube_{side}"))
    return in_cubes.agg(F.count("*").alias(f"n_{side}"), *(
        f(a).alias(f"{name}_{a}_{side}") for a in AXES for f, name in ((F.min, "least"), (F.max, "most"))))


def _length(parts: list[Column]) -> Column:
    return F.sqrt(sum((p * p for p in parts[1:]), parts[0] * parts[0]))


def _cube_pairs(points: DataFrame, others: DataFrame, k: int) -> tuple[DataFrame, list[int]]:
    """(digits, cube_p, cube_o): cubes of which the second may hold one of the ``k`` nearest of a point in the first.

    A cube of points is divided, with the cubes of others near it, until at most ``FEW * k``
    others are left. Each point lies in one cube_p. Also returns the levels that occur, as digits.
    """
    apart = {a: (F.col(f"least_{a}_o") - F.col(f"most_{a}_p"), F.col(f"least_{a}_p") - F.col(f"most_{a}_o")) for a in AXES}
    near = _length([F.greatest(*apart[a], F.lit(0.0)) for a in AXES])
    far = _length([F.greatest(*(-d for d in apart[a])) for a in AXES])
    of_cube = Window.partitionBy("cube_p")
    pairs, found = None, {}
    for above, digits in zip(LEVELS, LEVELS[1:]):
        p, o = _boxes(points, "p", above, digits), _boxes(others, "o", above, digits)
        if pairs is None:
            both = p.join(o, F.col("above_p") == F.col("above_o")).withColumn("reach", F.lit(ANYWHERE))
        else:
            both = pairs.join(o, "above_o").join(p, "above_p")
        both = both.select("cube_p", "cube_o", "n_o", "reach", near.alias("near"), far.alias("far")) \
            .where("near <= reach").drop("reach")
        # Within the least distance that surely covers k others lie all that can be among the k nearest.
        covered = F.sum("n_o").over(of_cube.orderBy("far"))
        reach = F.min(F.when(F.col("covered") >= k, F.col("far") + SLACK)).over(of_cube)
        crowded = (F.sum("n_o").over(of_cube) > FEW * k) & F.lit(digits < LEVELS[-1])
        level = checkpointed(
            both.withColumn("covered", covered).withColumn("reach", F.coalesce(reach, F.lit(ANYWHERE))).where("near <= reach")
            .select("cube_p", "cube_o", "reach", crowded.alias("crowded")))
        done, left = level.agg(F.count_if(~F.col("crowded")), F.count_if("crowded")).first()
        if done or not left:
            found[digits] = level.where("not crowded").select(F.lit(digits).alias("digits"), "cube_p", "cube_o")
        if not left:
            break
        pairs = level.where("crowded").select(F.col("cube_p").alias("above_p"), F.col("cube_o").alias("above_o"), "reach")
    return reduce(DataFrame.union, found.values()), list(found)


def _at_levels(points: DataFrame, levels: list[int], name: str) -> DataFrame:
    """``points`` with their cube at each of these levels: a row each, with ``digits`` and the cube as ``name``."""
    cubes = [F.struct(F.lit(digits).alias("digits"), _cube_at(F.col("cube"), digits).alias(name)) for digits in levels]
    return points.select("*", F.inline(F.array(*cubes)))


def nearest_neighbours(points: DataFrame, others: DataFrame, k: int) -> DataFrame:
    """The ``k`` nearest of ``others`` (other_id, x, y) for each of ``points`` (point_id, x, y).

    x is a longitude and y a latitude in degrees. Returns (point_id, nearness,
    other_id, distance_km), nearness from 1; equal distances go by the lower
    other_id. Fewer than ``k`` rows only if there are fewer others. Rows without
    a finite position are left out.

    Points at one position are searched for once, and of others at one position
    only the first ``k`` can count, so crowded positions cost no more than others.
    """
    here = Window.partitionBy("x", "y").orderBy("other_id")
    others = others.select("other_id", "x", "y").dropna().withColumn("place", F.row_number().over(here)) \
        .where(F.col("place") <= k).drop("place")
    points = points.select("point_id", "x", "y").dropna()
    others = checkpointed(_in_cubes(others))
    points = checkpointed(points)
    positions = checkpointed(_in_cubes(points.select("x", "y").distinct()))

    pairs, levels = _cube_pairs(positions, others, k)
    from_ = _at_levels(positions, levels, "cube_p").select("digits", "cube_p", "x", "y")
    to = _at_levels(others, levels, "cube_o").select(
        "digits", "cube_o", "other_id", F.col("x").alias("other_x"), F.col("y").alias("other_y"))
    # A cube may hold many points but few others near them, so the others are the side that the join keeps in memory.
    both = from_.join(pairs.join(to, ["digits", "cube_o"]), ["digits", "cube_p"])
    distance = distance_km(F.col("x"), F.col("y"), F.col("other_x"), F.col("other_y"))
    order = Window.partitionBy("x", "y").orderBy("distance_km", "other_id")
    found = (both.select("x", "y", "other_id", distance.alias("distance_km"))
             .withColumn("nearness", F.row_number().over(order)).where(F.col("nearness") <= k))
    return points.join(found, ["x", "y"]).select("point_id", "nearness", "other_id", "distance_km")
