"""Stat sheets, captions and lists over one small made-up response, with values worked out by hand.

Case 1 has a closed tree job (delivered twice) and an unclaimed tarp job. Case 2 has a claimed tree job, whose
earlier version is invalid, and half-done mucking out. Case 3 has an unclaimed tree job, a closed
rebuild by the platform's own organisation and a closed tarp job. Case 4 is withdrawn, case 5 comes after the
reporting period, case 6 belongs to an earlier storm and case 7 has neither items nor a location.
"""

import datetime as dt
from decimal import Decimal

import pytest

from reliefspark.plans import areas, history, hotline, organizations, shaping
from reliefspark.scope import Scope
from reliefspark.sources import SCHEMAS, Tables

from test_geometry import square, wkb_point, wkb_polygon

SCOPE = Scope(incident_ids=(21, 22), states=("MO", "KY"))


def _at(text):
    return dt.datetime.fromisoformat(f"2024-{text}") if len(text) < 12 else dt.datetime.fromisoformat(text)


def _rows():
    early, gone = _at("2020-06-02 00:00"), _at("03-05")
    yes, a, b = _at("03-01"), wkb_point(1, 1), wkb_point(3, 1)
    item = (1, 1, 21, "trees", "closed_completed", 1, 1, _at("03-03"), None)
    return {
        "incidents": [(21, "Storm Ada", "Ada", "hurricane", _at("03-01"), "UTC", None), (22, "Storm Bob", "Bob", "hurricane", _at("03-05"), "UTC", None),
                      (10, "Storm Old", "Old", "hurricane", early, "UTC", None), (12, "Storm Gone", None, "hurricane", early, "UTC", gone),
                      (13, "Flood", None, "flood_tstorm", early, "UTC", None), (14, "Late", None, "tropical_storm", _at("09-01"), "UTC", None)],
        "work_types": [("trees", Decimal(100)), ("tarp", Decimal(50)), ("muck_out", Decimal(1000)), ("rebuild", Decimal(5000)), ("other", None)],
        "work_statuses": [("open_unassigned", "open", Decimal(0)), ("open_assigned", "open", Decimal(0)),
                          ("open_partially", "open", Decimal("0.5")), ("closed_completed", "closed", Decimal(1))],
        "locations": [(1, "Ash County, MO", 1, 14, wkb_polygon([square(0, 0, 2, 2)]), None), (2, "Birch County, KY", 1, 14, None, wkb_polygon([square(2, 0, 4, 2)])),
                      (3, "Ash County, MO", 1, 3, wkb_polygon([square(0, 0, 5, 5)]), None)],
        "worksites": [(1, 21, _at("03-02"), None, 1, None, "MO", Decimal("0.8"), a), (2, 21, _at("03-03"), None, None, None, "MO", Decimal("0.6"), a),
                      (3, 22, _at("03-06"), None, 2, None, "KY", Decimal("0.2"), b), (4, 21, _at("03-03"), gone, 4, None, "MO", Decimal("0.9"), a),
                      (5, 21, _at("12-01"), None, 5, None, "MO", Decimal("0.9"), a), (6, 10, early, None, 3, None, "KY", Decimal("0.5"), b),
                      (7, 21, _at("03-04"), None, 1, None, "MO", None, None)],
        "work_items": [item, item, (2, 1, 21, "tarp", "open_unassigned", None, 1, _at("03-03"), None),
                       (3, 2, 21, "trees", "open_unassigned", None, 2, _at("03-04"), gone), (4, 2, 21, "trees", "open_assigned", 2, 2, _at("03-05"), None),
                       (5, 2, 21, "muck_out", "open_partially", 1, 2, _at("03-06"), None), (6, 3, 22, "trees", "open_unassigned", None, 3, _at("03-07"), None),
                       (7, 3, 22, "rebuild", "closed_completed", 89, 3, _at("04-20"), None), (8, 4, 21, "trees", "closed_completed", 4, 1, _at("03-04"), None),
                       (9, 6, 10, "trees", "closed_completed", 3, 3, early, None), (10, 3, 22, "tarp", "closed_completed", 3, None, _at("04-20"), None)],
        "organizations": [(1, "One", "orgType.voad"), (2, "Two", None), (3, "Three", "orgType.government"), (4, "Four", None), (89, "Service", None)],
        "deployments": [(1, 1, 21, yes, None), (2, 1, 22, yes, None), (3, 2, 22, yes, None), (4, 3, 21, None, None), (5, 4, 21, yes, gone), (6, 3, 10, yes, None)],
        "users": [(1, "Ann", "A", "a@example.org", 1, None, False), (2, "Bo", "B", "b@example.org", 2, None, False),
                  (3, "Cy", None, "c@example.org", None, None, False), (4, "Di", "D", "d@example.org", 3, None, False),
                  (5, "Eve", "E", "e@example.org", 4, None, False)],
        "calls_in": [(1, "s1", [21], 1, 1, _at("03-03")), (2, "s1", [21, 22], 1, 4, _at("03-03")), (3, "s2", [22], 2, 4, _at("03-10")),
                     (4, "s3", [10], 3, 2, early), (5, None, [21], 4, 1, _at("03-04")), (6, "s4", [], 5, 1, _at("03-04"))],
        "call_statuses": [(1, 1, None, 1, _at("03-03")), (2, 2, None, 4, _at("03-03")), (3, 3, None, 4, _at("03-13")), (4, 4, None, 2, early),
                          (5, None, 1, 2, _at("03-05")), (6, 1, None, None, _at("03-03"))],
        "calls_out": [(1, [21], 5, _at("03-05"))],
        "hotline_periods": [(21, _at("03-01"), _at("2024-03-03 06:30")), (22, _at("03-05"), None)],
        "engagement": [(21, dt.date(2024, 3, 5), 0.25), (22, dt.date(2024, 3, 5), None), (10, dt.date(2024, 3, 5), 0.5)],
        "user_locations": [(1, 4, a, _at("03-01")), (2, 4, b, _at("03-05")), (3, 1, None, _at("03-05"))],
    }


@pytest.fixture(scope="module")
def t(spark):
    return Tables(spark, None, {name: spark.createDataFrame(rows, SCHEMAS[name]) for name, rows in _rows().items()})


def _values(sheet):
    return [r["value"] for r in sheet.collect()]


def _insights(sheet):
    return {r["chart_title"]: r["insight"] for r in sheet.collect()}


def test_lists(t):
    assert [tuple(r)[:4] for r in organizations.participating_orgs(t, SCOPE).collect()] == [
        (3, "Three", "government", 1), (1, "One", "voad", 4), (2, "Two", None, 2), (4, "Four", None, 1), (5, None, None, 1)]
    assert [(r["id"], r["name"]) for r in organizations.participating_users(t, SCOPE).collect()] == [(1, "One"), (2, "Two"), (4, "Three")]
    assert [tuple(r) for r in hotline.top_volunteers(t, SCOPE).collect()] == [
        (1, "Di D", "Birch, KY", "March 2024", "Three", 2), (2, "Ann A", "Location Unknown", "March 2024", "One", 1),
        (3, "Bo B", "Location Unknown", "June 2020", "Two", 1)]
    assert [tuple(r) for r in areas.state_cases_by_area(t, SCOPE).collect()] == [
        ("KY", "Birch County, KY", 1, Decimal("1.00")), ("MO", "Ash County, MO", 2, Decimal("0.50"))]
    assert [tuple(r) for r in hotline.volunteer_engagement(t, SCOPE).collect()] == [
        (21, dt.date(2024, 3, 5), 25.0), (22, dt.date(2024, 3, 5), None)]


def test_map_layers_and_bubbles(spark, t):
    assert [tuple(r) for r in areas.county_layer_report(t, SCOPE).collect()] == [
        (1, "Ash County, MO", 2, 600.0, 2), (2, "Birch County, KY", 1, 5050.0, 1)]
    [volunteer] = shaping.volunteer_layer(hotline.volunteer_locations(t, SCOPE)).collect()
    assert (volunteer["user_id"], volunteer["point"], volunteer["call_count"]) == (4, "POINT (3.0 1.0)", 2)
    bubbles = shaping.bubble_labels(history.incident_bubbles(t, SCOPE)).collect()
    assert [(r["incident_short_name"], r["total_cases"], r["caption"], r["threshold"], r["show_label"]) for r in bubbles] == [
        ("Old", 1, "Old\n100% of 1", 3.0, False), ("Ada", 5, "Ada\n42% of 5", 3.0, True)]

    geom = wkb_polygon([square(0, 0, 1, 1)])
    calls = [("a", 201, geom, None, 9), ("b", 202, geom, None, 99), ("c", 203, geom, None, 999), ("d", 204, b"\x01", geom, 5)]
    layer = shaping.heatmap_layer(spark.createDataFrame(calls, "area_name string, area_code int, geom binary, poly binary, calls long"))
    assert [(r["area_code"], round(r["size"], 6)) for r in layer.collect()] == [(203, 20.0), (202, 10.5), (201, 1.0)]


def test_running_closures_have_a_column_per_work_type_and_no_gaps(spark):
    day = [dt.date(2024, 3, d) for d in range(1, 5)]
    rows = [(day[0], "trees", 1.0), (day[2], "trees", 0.5), (day[2], "tarp", 2.0), (day[3], "rebuild", 9.0), (day[0], "tarp", None)]
    closures = spark.createDataFrame(rows, "creation_date date, work_type_key string, closed_cases double")
    out = shaping.cumulative_worktypes(closures, ["trees", "tarp", "rebuild"])
    assert out.columns == ["creation_date", "Tarp", "Trees"]
    assert [tuple(r) for r in out.collect()] == [(day[0], 0.0, 1.0), (day[1], 0.0, 1.0), (day[2], 2.0, 1.5)]
