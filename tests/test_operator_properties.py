"""Randomized checks of the shared operators against plain-Python versions:
latest version per key (null times count as newest), the capped sample, and
top-k with one ``Other`` row."""

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reliefspark.operators.latest import latest_per_key
from reliefspark.operators.sampling import capped_sample
from reliefspark.plans.areas import top_with_other

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
DAY = dt.date(2024, 3, 1)
T0 = dt.datetime(2024, 3, 1, 12)

versions = st.lists(st.tuples(
    st.integers(1, 4),                                   # case
    st.sampled_from(["trees", "debris", "tarp"]),        # work type
    st.integers(0, 3),                                   # day offset
    st.one_of(st.none(), st.integers(0, 3)),             # created_at offset in hours, or missing
), min_size=1, max_size=30)


@SETTINGS
@given(rows=versions)
def test_latest_per_key_matches_brute_force(spark, rows):
    data = [(i, case, wt, DAY + dt.timedelta(days=d), None if h is None else T0 + dt.timedelta(hours=h))
            for i, (case, wt, d, h) in enumerate(rows)]
    df = spark.createDataFrame(data, "snapshot_id long, worksite_id long, work_type_key string, the_date date, "
                                     "created_at timestamp_ntz")
    got = {(r["worksite_id"], r["work_type_key"]): r["snapshot_id"]
           for r in latest_per_key(df, ["worksite_id", "work_type_key"]).collect()}

    def rank(r):  # newest first: latest date, missing created_at as newest, then highest id
        return (r[3], r[4] is None, r[4] or T0, r[0])
    expected = {}
    for r in data:
        key = (r[1], r[2])
        if key not in expected or rank(r) > rank(expected[key]):
            expected[key] = r
    assert got == {k: v[0] for k, v in expected.items()}


strata = st.lists(st.one_of(st.none(), st.sampled_from(["MO", "KY", "TX", "WV"])), min_size=0, max_size=60)


@SETTINGS
@given(states=strata, cap=st.integers(1, 6), seed=st.integers(0, 5), buckets=st.sampled_from([1, 3, 8]))
def test_capped_sample_invariants(spark, states, cap, seed, buckets):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(states)], "id long, state string")
    rows = capped_sample(df, "state", "id", cap, seed, salt_buckets=buckets).collect()
    ids = [r["id"] for r in rows]
    assert len(ids) == len(set(ids))
    for s in set(states):
        n = states.count(s)
        drawn = sum(1 for r in rows if r["state"] == s)
        assert drawn == (n if s is None else min(cap, n))
    again = {r["id"] for r in capped_sample(df.repartition(3), "state", "id", cap, seed, salt_buckets=buckets).collect()}
    assert again == set(ids)


areas = st.lists(st.tuples(st.integers(1, 40), st.integers(0, 100)), min_size=1, max_size=30)


@SETTINGS
@given(rows=areas, k=st.integers(1, 8))
def test_top_with_other_keeps_totals(spark, rows, k):
    data = [(f"Area {i:02d}", n, Decimal(p) / 100) for i, (n, p) in enumerate(rows)]
    df = spark.createDataFrame(data, "area_name string, total_cases int, percentage_closed decimal(10,2)")
    out = top_with_other(df, F.lit("Areas"), k).orderBy("_rank").collect()
    assert sum(r["total_cases"] for r in out) == sum(n for _, n, _ in data)
    ranked = sorted(data, key=lambda r: (-r[1], r[0]))
    top, rest = ranked[:k], ranked[k:]
    assert [(r["area_name"], r["total_cases"]) for r in out[:len(top)]] == [(a, n) for a, n, _ in top]
    if rest:
        other = out[-1]
        assert other["area_name"] == f"Other {len(rest)} Areas" and other["total_cases"] == sum(n for _, n, _ in rest)
        weighted = sum(n * p for _, n, p in rest) / sum(n for _, n, _ in rest)
        # Rounded to two places from the case-weighted mean of the rounded rates.
        assert abs(other["percentage_closed"] - weighted) <= Decimal("0.005000001")
    else:
        assert len(out) == len(top)
