"""Physical-plan checks and properties of the reports.

Plans: the incident filter reaches the Parquet scan, no Cartesian product
appears, and no row-at-a-time Python UDF runs; Arrow-batched Python runs only
where WKB geometry is decoded. Properties: a fully valued case splits into
shares summing to one, the top-20-plus-Other table keeps every counted case,
and results do not depend on the number of shuffle partitions."""

import os
import re

import pytest
from pyspark.sql import functions as F

from reliefspark import jobs
from reliefspark.operators.filters import drop_work_types, live_snapshots
from reliefspark.operators.fractional import case_amounts
from reliefspark.operators.latest import latest_per_key
from reliefspark.scope import EXCLUDED_WORK_TYPES, Scope
from reliefspark.sources import Tables

from compare import assert_same_rows
from conftest import duck_over

SNAPSHOT_REPORTS = ["cases_by_status", "state_cases_by_status", "worktype_closures", "worktype_summary",
                    "needs_met_by_svi", "value_by_svi", "cases_by_area", "county_value"]
BASE_TABLE_REPORTS = ["days_waiting", "daily_calls", "daily_active_orgs", "participating_orgs", "incident_bubbles",
                      "service_stats", "hotline_stats", "orgs_by_year", "top_call_orgs"]
SPATIAL_REPORTS = ["points_in_polygons", "cover_stats", "state_stats", "volunteer_stats", "state_cases_by_area"]


def _plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("name", SNAPSHOT_REPORTS + BASE_TABLE_REPORTS + SPATIAL_REPORTS)
def test_plan_has_no_cartesian_product_or_row_python(spark, data_root, capsys, name):
    plan = _plan(getattr(jobs, name)(spark, os.path.join(data_root, "sf0.01")), capsys)
    assert "CartesianProduct" not in plan
    assert "BatchEvalPython" not in plan
    if name not in SPATIAL_REPORTS:
        assert "ArrowEvalPython" not in plan


@pytest.mark.parametrize("name", SNAPSHOT_REPORTS)
def test_incident_filter_reaches_the_snapshot_scan(spark, data_root, capsys, name):
    plan = _plan(getattr(jobs, name)(spark, os.path.join(data_root, "sf0.01")), capsys)
    scans = re.findall(r"^\(\d+\) Scan parquet[^\n]*\n((?:[^\n]+\n)+)", plan, re.MULTILINE)
    snapshot_scans = [s for s in scans if "snapshots.parquet" in s]
    assert snapshot_scans
    for scan in snapshot_scans:
        pushed = re.search(r"PushedFilters: \[([^\n]*)\]", scan).group(1)
        assert "In(incident_id, [21,22])" in pushed
        read = re.search(r"ReadSchema: struct<([^\n]*)>", scan).group(1)
        # Column pruning: none of these reports needs the reporting organisation.
        assert "ww_reported_by" not in read


def test_fully_valued_case_shares_sum_to_one(spark, data_root):
    t = Tables(spark, os.path.join(data_root, "sf0.01"))
    live = live_snapshots(t.snapshots, (21, 22))
    latest = latest_per_key(drop_work_types(live, EXCLUDED_WORK_TYPES), ["worksite_id", "work_type_key"])
    complete = latest.groupBy("worksite_id").agg(
        F.min(F.col("work_type_value").isNotNull() & F.col("percent_closed_hash").isNotNull()).alias("ok"))
    per_case = case_amounts(latest, ["worksite_id"]).join(complete.where("ok"), "worksite_id", "left_semi") \
        .where(F.col("total_value") != 0)
    sums = per_case.select((F.coalesce("closed_share", F.lit(0.0)) + F.coalesce("open_claimed_share", F.lit(0.0))
                            + F.coalesce("open_unclaimed_share", F.lit(0.0))).alias("s"))
    values = [r["s"] for r in sums.collect()]
    assert values
    assert all(abs(v - 1.0) < 1e-9 for v in values)


MANY_STATES = ("MO", "KY", "TX", "WV", "NC", "SC", "TN", "AR", "LA", "GA", "FL", "AL", "MS", "VA", "OH", "IN",
               "IL", "OK", "PA", "NY", "NJ")

COUNTED_CASES_SQL = """
WITH live AS (
  SELECT * FROM snapshots WHERE incident_id IN (21, 22) AND is_within_analysis AND invalidated_at IS NULL),
listed AS (
  SELECT * FROM live WHERE right(coalesce(home_local_division_name, home_city_name), 2) IN ({states})),
geo AS (
  SELECT DISTINCT ON (worksite_id) worksite_id, home_local_division_name AS county, home_city_name AS city
  FROM listed ORDER BY worksite_id, the_date, created_at NULLS LAST, snapshot_id)
SELECT count(*) FROM geo
WHERE coalesce(county, city) IS NOT NULL
  AND worksite_id IN (SELECT worksite_id FROM live WHERE work_type_key IS NOT NULL
                      AND work_type_key NOT IN ('mold_remediation', 'rebuild', 'heating', 'shopping', 'report'))
"""


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_top_areas_with_other_keep_every_case(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    rows = jobs.cases_by_area(spark, root, Scope(states=MANY_STATES)).collect()
    assert len(rows) <= 21
    others = [r for r in rows if r["area_name"].startswith("Other ")]
    assert len(others) <= 1 and (not others or rows[-1]["area_name"] == others[0]["area_name"])
    states = ", ".join(f"'{s}'" for s in MANY_STATES)
    (counted,) = duck_over(root).execute(COUNTED_CASES_SQL.format(states=states)).fetchone()
    assert sum(r["total_cases"] for r in rows) == counted
    if others:
        assert len(rows) == 21 and int(others[0]["area_name"].split()[1]) >= 1


@pytest.mark.parametrize("name", ["cases_by_status", "worktype_closures", "value_by_svi", "daily_active_orgs"])
def test_results_do_not_depend_on_shuffle_partitions(spark, data_root, name):
    root = os.path.join(data_root, "sf0.01")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = getattr(jobs, name)(spark, root).toPandas()
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        many = getattr(jobs, name)(spark, root).toPandas()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert_same_rows(few, many)


def test_each_geometry_blob_is_decoded_once(spark, data_root, capsys):
    df = jobs.points_in_polygons(spark, os.path.join(data_root, "sf0.01"))
    capsys.readouterr()
    df.explain()
    plan = capsys.readouterr().out
    python_steps = [line for line in plan.splitlines() if "ArrowEvalPython" in line]
    assert sum(line.count("_point_batch(") for line in python_steps) == 1
    assert sum(line.count("_polygons_batch(") for line in python_steps) == 2


def test_incident_partitioned_tables_are_pruned_at_the_scan(spark, data_root, tmp_path, capsys):
    src = os.path.join(data_root, "sf0.001")
    for name in os.listdir(src):
        if name.endswith(".parquet") and name != "snapshots.parquet":
            os.symlink(os.path.join(src, name), tmp_path / name)
    spark.read.parquet(os.path.join(src, "snapshots.parquet")).write.partitionBy("incident_id") \
        .parquet(str(tmp_path / "snapshots.parquet"))
    flat = jobs.cases_by_status(spark, src).toPandas()
    partitioned = jobs.cases_by_status(spark, str(tmp_path))
    assert_same_rows(partitioned.toPandas(), flat)
    plan = _plan(partitioned, capsys)
    assert re.search(r"PartitionFilters: \[[^\]]*incident_id[^\]]*IN \(21,22\)", plan)
