"""Shared operators on small hand-built rows, including the odd cases: null
and repeated incidents in a call's list, overlapping open periods, events on
the boundary instants, ties in ordered lists."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from reliefspark.operators.aggregates import activity_span, ordered_list, share_of_total, total_duration
from reliefspark.operators.joins import call_incident_pairs, cases_with_closed_item, during_open_hours
from reliefspark.operators.ranking import leaderboard, top_k_per_group
from reliefspark.operators.sampling import capped_sample
from reliefspark.operators.spine import date_spine, fill_spine, running_total

T = dt.datetime


def test_call_incident_pairs_explodes_distinct_incidents(spark):
    calls = spark.createDataFrame(
        [(1, [21, 21, 22]), (2, None), (3, []), (4, [22])], "id long, incident_id array<int>")
    got = sorted(tuple(r) for r in call_incident_pairs(calls).collect())
    assert got == [(1, 21), (1, 22), (4, 22)]


def test_cases_with_closed_item_uses_live_closed_versions(spark):
    items = spark.createDataFrame([
        (1, "closed_completed", None), (1, "closed_completed", None), (2, "closed_duplicate", T(2024, 1, 2)),
        (3, "open_assigned", None), (4, "closed_rejected", None)],
        "worksite_id long, status_key string, invalidated_at timestamp_ntz")
    assert sorted(r[0] for r in cases_with_closed_item(items).collect()) == [1, 4]


def test_during_open_hours_is_strict_and_spans_all_periods(spark):
    periods = spark.createDataFrame([(T(2024, 1, 1, 8), T(2024, 1, 1, 17)), (T(2024, 1, 3, 8), T(2024, 1, 3, 17))],
                                    "start_at timestamp_ntz, end_at timestamp_ntz")
    events = spark.createDataFrame([(1, T(2024, 1, 1, 8)), (2, T(2024, 1, 1, 9)), (3, T(2024, 1, 2, 12)),
                                    (4, T(2024, 1, 3, 17)), (5, T(2024, 1, 3, 18))], "id long, created_at timestamp_ntz")
    assert sorted(r["id"] for r in during_open_hours(events, periods).collect()) == [2, 3]


def test_total_duration_sums_days_and_time_apart(spark):
    periods = spark.createDataFrame([(T(2024, 1, 1, 0), T(2024, 1, 2, 18)), (T(2024, 1, 1, 12), T(2024, 1, 1, 23))],
                                    "start_at timestamp_ntz, end_at timestamp_ntz")
    row = total_duration(periods, "start_at", "end_at").first()
    assert row["days"] == 1 and row["micros"] == (18 + 11) * 3600 * 10**6
    empty = total_duration(periods.limit(0), "start_at", "end_at").first()
    assert empty["days"] is None and empty["micros"] is None


def test_activity_span_per_key_skips_null_keys(spark):
    df = spark.createDataFrame([(1, T(2024, 1, 1)), (1, T(2024, 1, 3, 12)), (2, T(2024, 1, 5)), (None, T(2024, 1, 1))],
                               "user_id long, created_at timestamp_ntz")
    got = {r["user_id"]: r["days"] for r in activity_span(df, "user_id", "created_at").collect()}
    assert got == {1: pytest.approx(2.5), 2: 0.0}


def test_share_of_total_rounds_half_away_from_zero(spark):
    counts = spark.createDataFrame([("a", 1), ("b", 1), ("c", 6)], "k string, n long")
    got = {r["k"]: r["pct"] for r in share_of_total(counts, "n").collect()}
    assert got == {"a": 13, "b": 13, "c": 75}


def test_ordered_list_orders_and_breaks_ties_by_text(spark):
    df = spark.createDataFrame([("MO", "b", 2), ("MO", "a", 2), ("MO", "c", 5), ("KY", "z", 1)], "s string, t string, n long")
    got = {r["s"]: r["txt"] for r in ordered_list(df, ["s"], [-F.col("n")], F.col("t"), ", ", "txt").collect()}
    assert got == {"MO": "c, a, b", "KY": "z"}


def test_leaderboard_and_top_k_per_group(spark):
    df = spark.createDataFrame([(1, "MO", 5), (2, "MO", 7), (3, "KY", 7), (4, "MO", 7)], "id long, s string, n long")
    top = [(r["rank"], r["id"]) for r in leaderboard(df, [F.col("n").desc(), F.col("id")], 2).orderBy("rank").collect()]
    assert top == [(1, 2), (2, 3)]
    per = sorted((r["s"], r["rank"], r["id"]) for r in top_k_per_group(df, ["s"], [F.col("n").desc(), F.col("id")], 1).collect())
    assert per == [("KY", 1, 3), ("MO", 1, 2)]


def test_capped_sample_with_one_hot_stratum(spark):
    # One stratum holds most rows, as a hot incident or state would.
    rows = [(i, "HOT") for i in range(500)] + [(1000 + i, "MO") for i in range(3)] + [(2000, None)]
    df = spark.createDataFrame(rows, "id long, state string")
    got = capped_sample(df, "state", "id", 40, seed=7, salt_buckets=8).collect()
    per = {}
    for r in got:
        per[r["state"]] = per.get(r["state"], 0) + 1
    assert per == {"HOT": 40, "MO": 3, None: 1}
    assert len({r["id"] for r in got}) == len(got)
    again = {r["id"] for r in capped_sample(df.repartition(5), "state", "id", 40, seed=7, salt_buckets=8).collect()}
    assert again == {r["id"] for r in got}


def test_date_spine_fill_and_running_total(spark):
    bounds = spark.createDataFrame([(dt.date(2024, 3, 1), dt.date(2024, 3, 4))], "lo date, hi date")
    spine = date_spine(bounds, "lo", "hi", "d")
    facts = spark.createDataFrame([(dt.date(2024, 3, 2), 2.0), (dt.date(2024, 3, 4), 1.5)], "d date, v double")
    filled = fill_spine(spine, facts, ["d"], {"v": 0.0})
    got = [(r["d"].day, r["v"]) for r in running_total(filled, "d", ["v"]).orderBy("d").collect()]
    assert got == [(1, 0.0), (2, 2.0), (3, 2.0), (4, 3.5)]
