"""Dates and zones on hand-built rows: waits at the histogram edges, a call
near midnight counted in both targets' zones, and an incident without
cases in the reporting period."""

import datetime as dt

import pytest

from reliefspark.plans import hotline, period, waiting
from reliefspark.scope import Scope
from reliefspark.sources import SCHEMAS, Tables

T = dt.datetime
DAY = dt.timedelta(days=1)


def _incidents(spark):
    rows = [
        # Starts at 03:00 UTC, still the previous local day in Chicago.
        (21, "Storm A", "A", "hurricane", T(2024, 3, 1, 3), "America/Chicago", None),
        (22, "Storm B", "B", "hurricane", T(2024, 3, 2, 12), "America/New_York", None),
        (23, "Storm C", "C", "hurricane", T(2024, 4, 1, 12), "America/New_York", None),
    ]
    return spark.createDataFrame(rows, SCHEMAS["incidents"])


def _worksites(spark):
    rows = [
        (1, 21, T(2024, 3, 2), None, 5, "A County, MO", "MO", None, None),
        (2, 21, T(2024, 6, 1), None, 5, "A County, MO", "MO", None, None),   # outside the waiting window
        (3, 22, T(2024, 3, 2, 18), None, 5, "B County, KY", "KY", None, None),
    ]
    return spark.createDataFrame(rows, SCHEMAS["worksites"])


def _item(i, case, status, after, invalidated=False):
    created = T(2024, 3, 2) + after if case == 1 else T(2024, 6, 1) + after
    return (i, case, 21, "trees", status, None, 7, created, T(2024, 5, 1) if invalidated else None)


@pytest.fixture(scope="module")
def tables(spark):
    items = [
        _item(1, 1, "closed_completed", -0.1 * DAY),
        _item(2, 1, "closed_completed", 0 * DAY),
        _item(3, 1, "closed_completed", 5.5 * DAY),
        _item(3, 1, "closed_completed", 5.5 * DAY),        # the same version delivered twice
        _item(4, 1, "closed_completed", 30 * DAY),
        _item(5, 1, "closed_completed", 30.1 * DAY),
        _item(6, 1, "open_assigned", 2 * DAY),
        _item(7, 1, "closed_completed", 3 * DAY, invalidated=True),
        _item(8, 2, "closed_completed", 1 * DAY),
    ]
    calls = [
        # 05:30 UTC is 23:30 the day before in Chicago and 00:30 in New York.
        (1, "s1", [21, 22], 1, 7, T(2024, 3, 10, 5, 30)),
        (2, "s1", [21, 22], 1, 8, T(2024, 3, 10, 5, 31)),
        (3, "s2", [21, 21], 1, 7, T(2024, 3, 12, 15)),
        (4, "s3", None, 1, 7, T(2024, 3, 12, 15)),
        (5, "s4", [], 1, 7, T(2024, 3, 12, 15)),
        (6, None, [22], 1, 7, T(2024, 3, 12, 15)),
    ]
    return Tables(spark, None, {
        "incidents": _incidents(spark), "worksites": _worksites(spark),
        "work_items": spark.createDataFrame(items, SCHEMAS["work_items"]),
        "calls_in": spark.createDataFrame(calls, SCHEMAS["calls_in"]),
    })


def test_days_waiting_counts_whole_days_0_to_30(tables):
    rows = {r["day"]: r["count"] for r in waiting.days_waiting(tables, Scope(incident_ids=(21, 22))).collect()}
    assert sorted(rows) == list(range(31))
    assert {d: n for d, n in rows.items() if n} == {0: 1, 5: 2, 30: 2}


def test_report_period_starts_at_the_later_of_start_and_first_case(tables):
    rows = {r["incident_id"]: (r["period_start"], r["period_end"])
            for r in period.report_period(tables, Scope(incident_ids=(21, 22, 23))).collect()}
    # 21 starts on Feb 29 locally but its first case is local Mar 1; 23 has no cases.
    assert rows[21] == (dt.date(2024, 3, 1), dt.date(2024, 4, 29))
    assert rows[22] == (dt.date(2024, 3, 2), dt.date(2024, 4, 30))
    assert rows[23] == (dt.date(2024, 4, 1), dt.date(2024, 5, 30))
    assert rows[None] == (dt.date(2024, 3, 1), dt.date(2024, 5, 30))


def test_daily_calls_counts_a_call_on_each_targets_local_day(tables):
    rows = {r["creation_date"]: r["phone_calls"] for r in hotline.daily_calls(tables, Scope(incident_ids=(21, 22))).collect()}
    assert min(rows) == dt.date(2024, 3, 1) and max(rows) == dt.date(2024, 4, 30) and len(rows) == 61
    assert rows[dt.date(2024, 3, 9)] == 1 and rows[dt.date(2024, 3, 10)] == 1
    assert rows[dt.date(2024, 3, 12)] == 1
    assert sum(rows.values()) == 3
