"""The nearest-neighbour search against distances between all pairs."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from reliefspark.functions.geometry import parse_point
from reliefspark.operators.nearest import FEW, LEVELS, _at_levels, _cube_pairs, _in_cubes, nearest_neighbours
from reliefspark.plans import dispatch
from reliefspark.scope import Scope
from reliefspark.sources import Tables

from conftest import duck_over

SCHEMA = "{} long, x double, y double"


def brute_force(points, others, k):
    """{(point, nearness): (other, km)} from the distances between all pairs."""
    ids = np.array([o[0] for o in others])
    x2, y2 = np.radians([o[1] for o in others]), np.radians([o[2] for o in others])
    out = {}
    for i, x, y in points:
        x1, y1 = np.radians(x), np.radians(y)
        half = np.sin((y2 - y1) / 2) ** 2 + np.cos(y1) * np.cos(y2) * np.sin((x2 - x1) / 2) ** 2
        km = 2 * 6371.0088 * np.arcsin(np.minimum(np.sqrt(half), 1))
        for n, at in enumerate(np.lexsort([ids, np.round(km, 9)])[:k]):
            out[i, n + 1] = (int(ids[at]), km[at])
    return out


def assert_same(rows, expected):
    got = {(r[0], r[1]): (r[2], r[3]) for r in rows}
    assert len(got) == len(rows) and got.keys() == expected.keys()
    for key, (other, km) in expected.items():
        assert got[key][0] == other, (key, got[key], expected[key])
        assert got[key][1] == pytest.approx(km, abs=1e-6)


def test_equals_all_pairs_around_the_globe(spark):
    rng = np.random.default_rng(3)
    town = rng.normal([-95, 30], 0.02, (150, 2))
    globe = np.column_stack([rng.uniform(-180, 180, 60), np.degrees(np.arcsin(rng.uniform(-1, 1, 60)))])
    edges = [(180.0, 0.0), (-179.999, 0.01), (10.0, 90.0), (-170.0, 89.999), (0.0, -90.0), (-95.3, 30.4), (-95.3, 30.4)]
    points = [(i, float(x), float(y)) for i, (x, y) in enumerate([*globe, *town[:50], *edges])]
    others = [(i, float(x), float(y)) for i, (x, y) in enumerate([*town, *globe[:20], *[town[0]] * 5, (-180.0, 0.001), (0.0, 89.99)])]
    got = nearest_neighbours(spark.createDataFrame(points, SCHEMA.format("point_id")),
                             spark.createDataFrame(others, SCHEMA.format("other_id")), 3).collect()
    assert_same(got, brute_force(points, others, 3))


def test_only_crowded_cubes_are_divided(spark):
    rng = np.random.default_rng(4)
    wide, town = rng.uniform([-120, 30], [-80, 45], (300, 2)), rng.normal([-95, 30], 0.002, (200, 2))
    rows = [(i, float(x), float(y)) for i, (x, y) in enumerate([*wide, *town, *town[:20]])]
    places = _in_cubes(spark.createDataFrame(rows, SCHEMA.format("id"))).cache()
    pairs, levels = _cube_pairs(places, places, 2)
    assert levels[0] < 11 and levels[-1] == LEVELS[-1]
    cubes = {(r.digits, r.cube_p): r.n for r in pairs.join(_at_levels(places, levels, "cube_o"), ["digits", "cube_o"])
             .groupBy("digits", "cube_p").agg(F.count("*").alias("n")).collect()}
    assert all(n <= 2 * FEW for (digits, _), n in cubes.items() if digits < LEVELS[-1])
    met = [r.id for r in _at_levels(places, levels, "cube_p").collect() if (r.digits, r.cube_p) in cubes]
    assert sorted(met) == list(range(len(rows)))
    nearest = nearest_neighbours(*(spark.createDataFrame(rows, SCHEMA.format(name)) for name in ("point_id", "other_id")), 2)
    assert_same(nearest.collect(), brute_force(rows, rows, 2))


def test_few_others_and_missing_positions(spark):
    points = spark.createDataFrame([(1, 0.0, 0.0), (2, None, 1.0), (3, float("inf"), 1.0)], SCHEMA.format("point_id"))
    others = spark.createDataFrame([(7, 180.0, 0.0), (5, 0.0, 0.0), (9, float("nan"), 0.0)], SCHEMA.format("other_id"))
    got = nearest_neighbours(points, others, 3).collect()
    assert sorted((r.point_id, r.nearness, r.other_id) for r in got) == [(1, 1, 5), (1, 2, 7)]
    assert nearest_neighbours(points, others.limit(0), 3).count() == 0
    assert nearest_neighbours(points.limit(0), others, 3).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_volunteers_near_unclaimed_cases(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    if not os.path.isdir(root):
        pytest.skip(f"no {folder} data")
    duck = duck_over(root)
    cases = duck.execute("""
        SELECT id, location FROM worksites w WHERE invalidated_at IS NULL AND EXISTS (
            SELECT 1 FROM work_items i JOIN work_statuses s ON s.status = i.status_key
            WHERE i.worksite_id = w.id AND i.invalidated_at IS NULL AND i.work_type_claimed_by IS NULL
              AND s.primary_state = 'open')""").fetchall()
    fixes = duck.execute("""
        SELECT user_id, point FROM user_locations WHERE user_id IN (SELECT id FROM users WHERE is_deleted = false)
        ORDER BY created_at NULLS LAST, id""").fetchall()
    latest = {user: parse_point(blob) for user, blob in fixes if parse_point(blob)}
    points = [(i, *parse_point(blob)) for i, blob in cases if parse_point(blob)]
    expected = brute_force(points, [(user, *p) for user, p in latest.items()], 3)
    assert expected
    assert_same(dispatch.nearest_volunteers(Tables(spark, root), Scope()).collect(), expected)
