"""Files that a report run leaves for others: sheets per county, chart tables per state, and rows set aside for repair."""

import csv
import datetime as dt

import pytest

from reliefspark.plans.audit import source_audit
from reliefspark.plans.shaping import COUNTY_SHEET_TYPES
from reliefspark.sources import SCHEMAS, Tables
from reliefspark.sources.sheet_files import HEADER, publish_sheets

from test_geometry import square, wkb_point, wkb_polygon

SHEETS = ("asset_name string, location_id long, name string, sort_order int, work_type_key string, "
          "closed_commercial_value double, open_claimed_value double, open_unclaimed_value double")


def _sheet(asset, location_id, name, first):
    return [(asset, location_id, name, i + 1, key, first + i, 0.1 * i, 1e7 / 3 if i else 0.0) for i, key in enumerate(COUNTY_SHEET_TYPES)]


def _read(path):
    with open(path, encoding="utf-8", newline="") as lines:
        return list(csv.reader(lines))


def test_each_county_gets_a_sheet_of_its_own_and_a_second_run_changes_nothing(spark, tmp_path):
    long = "Ünïcode County " * 30
    # Made up for the test: clashing asset names, also but for their case, a missing id and a very long name.
    pairs = [("1_A_B_value", 1, "A B"), ("1_A_B_value", 1, "A/B"), ("1_a_b_value", 1, "a b"), ("_Springfield,_MO_value", None, "Springfield, MO"),
             ('2_"Quote"_value', 2, '"Quote"'), (f"3_{long}_value", 3, long)]
    rows = [r for n, p in enumerate(pairs) for r in _sheet(*p, 100.0 * n)]
    sheets = spark.createDataFrame(rows, SHEETS).repartition(5)
    listed = {(r["location_id"], r["name"]): r for r in publish_sheets(sheets, str(tmp_path)).collect()}
    assert set(listed) == {p[1:] for p in pairs}
    files = {p: p.read_bytes() for p in tmp_path.iterdir()}
    assert len(files) == len({str(p).lower() for p in files}) == len(pairs) and all(p.suffix == ".csv" for p in files)
    own = {float(_read(p)[1][1]): _read(p) for p in files}
    for n, (asset, location_id, name) in enumerate(pairs):
        header, *lines = own[100.0 * n]
        assert header == HEADER and [r[0] for r in lines] == ["Trees", "Debris", "Muck Out", "Fence", "Tarp", "Other"]
        assert [[float(v) for v in r[1:]] for r in lines] == [list(r[5:]) for r in _sheet(asset, location_id, name, 100.0 * n)]
        r = listed[location_id, name]
        assert (r["asset_name"], r["row_count"], r["closed"]) == (asset, 6, 600.0 * n + 15)

    publish_sheets(sheets.repartition(2), str(tmp_path))
    assert {p: p.read_bytes() for p in tmp_path.iterdir()} == files
    with pytest.raises(Exception, match="publish changed values to a new folder"):
        publish_sheets(spark.createDataFrame(_sheet(*pairs[4], 7.0), SHEETS), str(tmp_path))
    assert {p: p.read_bytes() for p in tmp_path.iterdir()} == files


def _tables(spark, **rows):
    return Tables(spark, None, {name: spark.createDataFrame(rows.get(name, []), SCHEMAS[name]) for name in (
        "work_items", "worksites", "snapshots", "locations", "calls_in", "work_types", "work_statuses", "incidents")})


def test_audit_counts_and_sets_aside_every_broken_row(spark, tmp_path):
    day = dt.datetime(2024, 3, 5)

    def item(i, case=1, kind="trees", status="open_assigned", at=day):
        return (i, case, 21, kind, status, None, None, at, None)

    def snapshot(i, case, kind):
        return (i, 21, case, kind, *[None] * 13)

    square_blob = wkb_polygon([square(0, 0, 1, 1)])
    t = _tables(
        spark,
        incidents=[(21, "A", None, None, day, None, None)], work_types=[("trees", None), (None, None)],
        work_statuses=[("open_assigned", "open", None)],
        worksites=[(1, 21, day, None, None, None, None, None, wkb_point(1, 2)), (2, 99, day, None, None, None, None, None, b"\x01"),
                   (3, None, day, None, None, None, None, None, None)],
        # Id 4 comes three times; the last row breaks four rules at once.
        work_items=[item(4), item(4), item(4), item(5, at=day - dt.timedelta(seconds=1)), item(6, case=9, at=dt.datetime(2000, 1, 1)),
                    item(7, kind="Trees "), item(8, kind=None, status="gone", case=None), item(8, kind=None, status="gone", case=None)],
        snapshots=[snapshot(1, 1, "trees"), snapshot(2, 8, None)],
        locations=[(1, "a", 1, 14, None, square_blob), (2, "b", 1, 14, b"\x01\x03", None), (3, "c", 1, 14, None, None)],
        calls_in=[(1, "s", [21, 99], 1, 1, day), (2, "s", [99, None], 1, 1, day), (3, "s", [], 1, 1, day), (4, "s", None, 1, 1, day)])
    found = {(r["table_name"], r["rule"]): (r["rows_checked"], r["rows_failing"]) for r in source_audit(t, str(tmp_path / "q")).collect()}
    assert found == {
        ("work_items", "repeated_row"): (8, 3), ("work_items", "unknown_case"): (8, 3), ("work_items", "unknown_work_type"): (8, 3),
        ("work_items", "unknown_status"): (8, 2), ("work_items", "before_case"): (8, 1),
        ("worksites", "unknown_incident"): (3, 2), ("worksites", "no_location"): (3, 2),
        ("snapshots", "unknown_case"): (2, 1), ("snapshots", "unknown_work_type"): (2, 1),
        ("locations", "no_polygon"): (3, 2), ("calls_in", "no_incident"): (4, 3)}
    for (table, rule), (_, failing) in found.items():
        aside = spark.read.parquet(str(tmp_path / "q" / table / f"rule={rule}"))
        assert aside.count() == failing and aside.columns == t[table].columns
    assert t.work_items.count() == 8


def test_audit_of_clean_or_empty_tables_still_lists_every_rule(spark, tmp_path):
    found = source_audit(_tables(spark), str(tmp_path / "q")).collect()
    assert len(found) == 11 and not any(r["rows_checked"] or r["rows_failing"] for r in found)
