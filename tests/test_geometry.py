"""WKB decoding and point-in-polygon containment, checked on hand-built
shapes and against a brute-force scan of every case and county."""

import math
import os
import random
import struct

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reliefspark.functions.geometry import CELL_SIZES, cover, parse_point, parse_polygons
from reliefspark.plans import spatial
from reliefspark.scope import Scope
from reliefspark.sources import SCHEMAS, Tables


def wkb_point(x, y, big=False, srid=None):
    e = ">" if big else "<"
    code = 1 | (0x20000000 if srid else 0)
    out = bytes([0 if big else 1]) + struct.pack(e + "I", code)
    if srid:
        out += struct.pack(e + "I", srid)
    return out + struct.pack(e + "dd", x, y)


def _poly_body(rings, e):
    out = struct.pack(e + "I", len(rings))
    for ring in rings:
        out += struct.pack(e + "I", len(ring)) + b"".join(struct.pack(e + "dd", *p) for p in ring)
    return out


def wkb_polygon(rings, big=False, srid=None):
    e = ">" if big else "<"
    code = 3 | (0x20000000 if srid else 0)
    head = bytes([0 if big else 1]) + struct.pack(e + "I", code) + (struct.pack(e + "I", srid) if srid else b"")
    return head + _poly_body(rings, e)


def wkb_multipolygon(parts, big=False):
    e = ">" if big else "<"
    out = bytes([0 if big else 1]) + struct.pack(e + "I", 6) + struct.pack(e + "I", len(parts))
    for rings in parts:
        out += wkb_polygon(rings, big)
    return out


def square(x0, y0, x1, y1):
    return [(x0, y0), (x1, y0), (x1, y1), (x0, y1), (x0, y0)]


def test_parse_point_orders_and_srid():
    assert parse_point(wkb_point(1.5, -2.25)) == (1.5, -2.25)
    assert parse_point(wkb_point(1.5, -2.25, big=True)) == (1.5, -2.25)
    assert parse_point(wkb_point(1.5, -2.25, srid=4326)) == (1.5, -2.25)
    assert parse_point(wkb_point(1.5, -2.25)[:-3]) is None
    assert parse_point(None) is None
    assert parse_point(b"") is None


def test_parse_polygons():
    rings = parse_polygons(wkb_polygon([square(0, 0, 4, 4), square(1, 1, 2, 2)], big=True, srid=4326))
    assert [(r["part"], r["ring"]) for r in rings] == [(0, 0), (0, 1)]
    assert rings[0]["xs"] == [0, 4, 4, 0, 0]
    multi = parse_polygons(wkb_multipolygon([[square(0, 0, 1, 1)], [square(5, 5, 6, 6)]]))
    assert [r["part"] for r in multi] == [0, 1]
    assert parse_polygons(wkb_polygon([square(0, 0, 1, 1)])[:30]) is None
    assert parse_polygons(wkb_point(1, 1)) is None


@pytest.fixture(scope="module")
def shapes_case(spark):
    concave = [(0, 10), (6, 10), (6, 16), (3, 13), (0, 16), (0, 10)]
    locations = [
        (1, "Holed County, MO", 1, 14, wkb_polygon([square(0, 0, 4, 4), square(1, 1, 2, 2)]), None),
        (2, "Multi County, MO", 1, 14, None, wkb_multipolygon([[square(10, 0, 11, 1)], [square(12, 0, 13, 1)]], big=True)),
        (3, "Concave County, KY", 1, 14, wkb_polygon([concave], srid=4326), wkb_polygon([concave])),
        (4, "Old Holed County, MO", 1, 3, wkb_polygon([square(-1, -1, 5, 5)]), None),
        (5, "Broken County, MO", 1, 14, b"\x01\x03\x00", None),
    ]
    cases = [
        (101, 3.0, 3.0),    # inside the holed square
        (102, 1.5, 1.5),    # inside the hole
        (103, 1.0, 1.5),    # on the hole's edge
        (104, 4.0, 2.0),    # on the outer edge
        (105, 0.0, 0.0),    # on a vertex
        (106, 12.5, 0.5),   # second part of the multipolygon
        (107, 11.5, 0.5),   # between the parts
        (108, 3.0, 14.0),   # in the concave notch
        (109, 1.0, 12.0),   # inside the concave shape
        (110, 4.5, 4.5),    # only in the older, larger copy
    ]
    schema = SCHEMAS["worksites"]
    ws = spark.createDataFrame([(i, 21, None, None, None, None, None, None, wkb_point(x, y, big=(i % 2 == 0)))
                                for i, x, y in cases] + [(111, 21, None, None, None, None, None, None, None)], schema)
    return Tables(spark, None, {"worksites": ws, "locations": spark.createDataFrame(locations, SCHEMAS["locations"])})


def test_points_in_polygons_edges_holes_parts(shapes_case):
    got = {(r.worksite_id, r.location_id) for r in spatial.points_in_polygons(shapes_case, Scope()).collect()}
    assert got == {(101, 1), (106, 2), (109, 3)}


def test_smallest_containing_area_any_creator(shapes_case):
    got = {r.worksite_id: (r.location_id, r.name) for r in spatial.smallest_containing_area(shapes_case, Scope()).collect()}
    assert got[101] == (1, "Holed County, MO")
    assert got[110] == (4, "Old Holed County, MO")
    assert got[102] == (4, "Old Holed County, MO")
    assert 111 not in got


def _inside_ring(xs, ys, px, py):
    inside = False
    for i in range(len(xs) - 1):
        x1, y1, x2, y2 = xs[i], ys[i], xs[i + 1], ys[i + 1]
        if (y1 > py) != (y2 > py) and px < (x2 - x1) * (py - y1) / (y2 - y1) + x1:
            inside = not inside
    return inside


def _on_ring(xs, ys, px, py):
    for i in range(len(xs) - 1):
        x1, y1, x2, y2 = xs[i], ys[i], xs[i + 1], ys[i + 1]
        if ((x2 - x1) * (py - y1) - (y2 - y1) * (px - x1) == 0 and min(x1, x2) <= px <= max(x1, x2)
                and min(y1, y2) <= py <= max(y1, y2)):
            return True
    return False


def _contains(rings, px, py):
    for part in {r["part"] for r in rings}:
        mine = [r for r in rings if r["part"] == part]
        outer = [r for r in mine if r["ring"] == 0]
        holes = [r for r in mine if r["ring"] > 0]
        if any(len(r["xs"]) >= 4 and _inside_ring(r["xs"], r["ys"], px, py) and not _on_ring(r["xs"], r["ys"], px, py)
               for r in outer) and not any(len(r["xs"]) >= 4 and (_inside_ring(r["xs"], r["ys"], px, py)
                                                                  or _on_ring(r["xs"], r["ys"], px, py)) for r in holes):
            return True
    return False


def test_points_in_polygons_equals_brute_force(spark, data_root):
    t = Tables(spark, os.path.join(data_root, "sf0.001"))
    got = {(r.worksite_id, r.location_id) for r in spatial.points_in_polygons(t, Scope()).collect()}
    counties = t.locations.where((F.col("type_id") == 1) & (F.col("created_by") == 14)).collect()
    shapes = [(c.id, [g for g in (parse_polygons(c.poly), parse_polygons(c.geom)) if g]) for c in counties]
    expected = set()
    for w in t.worksites.select("id", "location").collect():
        p = parse_point(w.location)
        if p is None:
            continue
        for loc_id, geoms in shapes:
            if any(_contains(g, p[0], p[1]) for g in geoms):
                expected.add((w.id, loc_id))
    assert got == expected
    assert len(expected) > 0


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(data=st.data())
def test_grid_join_matches_brute_force_on_random_concave_polygons(spark, data):
    # Star-shaped rings on a quarter-unit lattice spanning several 0.5 grid
    # cells; points on the same lattice land on vertices, edges and cell sides.
    quarter = st.integers(0, 24).map(lambda v: v / 4)
    polygons = []
    for loc_id in range(1, data.draw(st.integers(1, 3)) + 1):
        cx, cy = data.draw(quarter), data.draw(quarter)
        n = data.draw(st.integers(3, 9))
        radii = data.draw(st.lists(st.integers(1, 12), min_size=n, max_size=n))
        ring = []
        for k, r in enumerate(radii):
            angle = 2 * math.pi * k / n
            ring.append((round((cx + r / 4 * math.cos(angle)) * 4) / 4, round((cy + r / 4 * math.sin(angle)) * 4) / 4))
        ring.append(ring[0])
        polygons.append((loc_id, f"Random {loc_id}, MO", 1, 14, wkb_polygon([ring]), None))
    points = data.draw(st.lists(st.tuples(quarter, quarter), min_size=1, max_size=25))
    ws = spark.createDataFrame([(i, 21, None, None, None, None, None, None, wkb_point(x, y))
                                for i, (x, y) in enumerate(points)], SCHEMAS["worksites"])
    t = Tables(spark, None, {"worksites": ws, "locations": spark.createDataFrame(polygons, SCHEMAS["locations"])})
    got = {(r.worksite_id, r.location_id) for r in spatial.points_in_polygons(t, Scope()).collect()}
    expected = {(i, loc_id) for i, (x, y) in enumerate(points) for loc_id, _, _, _, blob, _ in polygons
                if _contains(parse_polygons(blob), x, y)}
    assert got == expected


def test_a_large_outline_is_cut_into_large_inner_and_small_border_cells():
    n = 20_000
    ring = [(15 + (9 + math.sin(37 * a)) * math.cos(a), -3 + (9 + math.sin(37 * a)) * math.sin(a))
            for a in (2 * math.pi * k / n for k in range(n))]
    rings = parse_polygons(wkb_polygon([ring + ring[:1], square(14, -4, 16, -2)]))
    cells = {(c["level"], c["cx"], c["cy"]): c["rings"] for c in cover(rings)}
    assert {level for level, *_ in cells} == {0, 1, 2} and all(own is None or level == 2 for (level, *_), own in cells.items())
    # The outline isn't copied to its cells: together they hold each edge a few times.
    assert sum(len(r["edges"]) for own in cells.values() for r in own or ()) < 12 * n

    rnd = random.Random(4)
    points = [(rnd.uniform(3, 27), rnd.uniform(-15, 9)) for _ in range(300)] + [(14.0, -3.0), (15.0, -3.0), (13.9, -3.0)]
    for x, y in points:
        own = [cells[k] for k in ((lv, math.floor(x / s), math.floor(y / s)) for lv, s in enumerate(CELL_SIZES)) if k in cells]
        assert len(own) <= 1
        found = bool(own) and (own[0] is None or _in_edges(own[0], x, y))
        assert found == _contains(rings, x, y), (x, y)


def _in_edges(own, x, y):
    def ring(r):
        odd = sum((e["y1"] > y) != (e["y2"] > y) and x < (e["x2"] - e["x1"]) * (y - e["y1"]) / (e["y2"] - e["y1"]) + e["x1"]
                  for e in r["edges"]) % 2
        return odd, any(_on_ring((e["x1"], e["x2"]), (e["y1"], e["y2"]), x, y) for e in r["edges"])
    outer = any(odd and not on for r in own if r["ring"] == 0 for odd, on in [ring(r)])
    return outer and not any(odd or on for r in own if r["ring"] > 0 for odd, on in [ring(r)])
