"""Reporting periods, the stored analysis window and snapshot freshness."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reliefspark.operators.filters import local_date
from reliefspark.scope import Scope
from reliefspark.sources import Tables

log = logging.getLogger(__name__)


def report_period(t: Tables, scope: Scope) -> DataFrame:
    """Per target incident: the reporting period starts on the later of the
    incident's local start date and the local date of its first live case and
    lasts ``scope.days`` days; without a start or time zone both dates are null. One more row (incident_id null) spans all
    targets, so it may be longer than ``scope.days``."""
    ids = list(scope.incident_ids)
    first_case = (t.worksites.where(F.col("incident_id").isin(ids) & F.col("invalidated_at").isNull())
                  .groupBy("incident_id").agg(F.min("created_at").alias("first_case_at")))
    inc = t.incidents.where(F.col("id").isin(ids)).select("id", "start_at", "timezone")
    joined = inc.join(first_case, inc.id == first_case.incident_id, "left")
    start_day = local_date(F.col("start_at"), F.col("timezone"))
    case_day = local_date(F.col("first_case_at"), F.col("timezone"))
    start = F.when(case_day > start_day, case_day).otherwise(start_day)
    per = joined.select(F.col("id").alias("incident_id"), start.alias("period_start")).withColumn(
        "period_end", F.date_add("period_start", scope.days - 1))
    overall = per.agg(F.min("period_start").alias("period_start"), F.max("period_end").alias("period_end")) \
        .where(F.col("period_start").isNotNull()).select(F.lit(None).cast("int").alias("incident_id"), "*")
    return per.unionByName(overall)


def overall_period(t: Tables, scope: Scope) -> DataFrame:
    """The single overall period row (period_start, period_end)."""
    return report_period(t, scope).where(F.col("incident_id").isNull()).select("period_start", "period_end")


def analysis_window(t: Tables, scope: Scope) -> DataFrame:
    """Dates covered by the stored analysis flag per target incident and over
    all of them (incident_id null). Invalidation is ignored."""
    rows = t.snapshots.where(F.col("incident_id").isin(list(scope.incident_ids)) & F.col("is_within_analysis")
                             & F.col("the_date").isNotNull())
    agg = rows.rollup("incident_id").agg(
        F.min("the_date").alias("first_date"), F.max("the_date").alias("last_date"),
        F.count_distinct("the_date").alias("distinct_dates"))
    return agg.where(F.col("first_date").isNotNull()).select(
        "incident_id", "first_date", "last_date", "distinct_dates",
        (F.datediff("last_date", "first_date") + 1).alias("span_days")).orderBy(F.col("incident_id").asc_nulls_last())


def snapshot_freshness(t: Tables, scope: Scope, as_of: dt.datetime | None = None, hours: float = 24) -> DataFrame:
    """Per distinct target: last snapshot date, last refresh and row count
    (invalidated rows included), whether it is missing and its age in hours.
    ``is_fresh`` is one verdict for the run: the newest refresh over all
    targets is less than ``hours`` old at ``as_of`` (default: now, UTC)."""
    spark = t.spark
    ids = sorted(set(int(i) for i in scope.incident_ids))
    as_of_col = F.lit(as_of).cast("timestamp_ntz") if as_of is not None else F.localtimestamp()
    targets = spark.createDataFrame([(i,) for i in ids], "incident_id int")
    stats = t.snapshots.where(F.col("incident_id").isin(ids)).groupBy("incident_id").agg(
        F.max("the_date").alias("last_snapshot_date"), F.max("updated_at").alias("last_updated_at"),
        F.count(F.lit(1)).alias("row_count"))
    per = targets.join(stats, "incident_id", "left").select(
        "incident_id", "last_snapshot_date", "last_updated_at",
        F.coalesce("row_count", F.lit(0)).cast("long").alias("row_count"),
        F.col("row_count").isNull().alias("is_missing"),
        (F.timestamp_diff("MICROSECOND", F.col("last_updated_at"), as_of_col) / F.lit(3_600_000_000.0)).alias("age_hours"))
    newest = stats.agg(F.max("last_updated_at").alias("newest"))
    fresh = newest.select(F.coalesce(
        F.timestamp_diff("MICROSECOND", F.col("newest"), as_of_col) < F.lit(int(hours * 3_600_000_000)),
        F.lit(False)).alias("is_fresh"))
    return per.crossJoin(fresh).orderBy("incident_id")


def newest_refresh(t: Tables, scope: Scope) -> dt.datetime | None:
    """When the targets' snapshots were last refreshed."""
    return t.snapshots.where(F.col("incident_id").isin(list(scope.incident_ids))).agg(F.max("updated_at")).first()[0]


class StaleSnapshotsError(RuntimeError):
    """The snapshot view is older than the freshness limit."""


def check_freshness(freshness: DataFrame, on_stale: str = "stop") -> list:
    """Act on a freshness table (one row per target incident): ``stop`` raises
    ``StaleSnapshotsError``, ``warn`` logs. Returns the rows."""
    rows = freshness.collect()
    stale = not rows or not rows[0]["is_fresh"]
    missing = [r["incident_id"] for r in rows if r["is_missing"]]
    if missing:
        log.warning("no snapshot rows for incidents %s", missing)
    if stale:
        msg = "snapshot view is not fresh for incidents %s" % [r["incident_id"] for r in rows]
        if on_stale == "stop":
            raise StaleSnapshotsError(msg)
        log.warning(msg)
    return rows
