"""The pace of response: how far the requested work of each incident was done by each day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reliefspark.operators.filters import drop_work_types
from reliefspark.operators.latest import latest_per_key, snapshot_recency
from reliefspark.operators.spine import date_spine, running_total
from reliefspark.scope import EXCLUDED_WORK_TYPES
from reliefspark.sources import Tables

JOB = ["incident_id", "worksite_id", "work_type_key"]


def response_curves(t: Tables) -> DataFrame:
    """Per incident and day since its first snapshot: cases, their total and closed work
    value and the closed share, as the latest versions up to that day state them.

    Each version becomes the change that it makes to its job's value, and a day's state is the sum of
    all changes so far. So every version is read once, however many days follow it.
    Amounts stay exact decimals until the end."""
    live = drop_work_types(t.snapshots.where(F.col("is_within_analysis") & F.col("invalidated_at").isNull()), EXCLUDED_WORK_TYPES)
    live = live.select(*JOB, "the_date", "created_at", "snapshot_id", F.coalesce("work_type_value", F.lit(0)).alias("total"),
                       F.coalesce(F.col("work_type_value") * F.col("percent_closed_hash"), F.lit(0)).alias("closed"))
    # One shuffle by case serves all three windows.
    versions = latest_per_key(live.repartition("incident_id", "worksite_id"), [*JOB, "the_date"], snapshot_recency(with_date=False))
    job = Window.partitionBy(*JOB).orderBy("the_date")
    case = Window.partitionBy("incident_id", "worksite_id").orderBy("the_date", "work_type_key")
    changes = versions.select(
        "incident_id", "the_date", (F.row_number().over(case) == 1).cast("int").alias("cases"),
        *[(F.col(c) - F.coalesce(F.lag(c).over(job), F.lit(0))).alias(c) for c in ("total", "closed")])
    daily = changes.groupBy("incident_id", "the_date").agg(*[F.sum(c).alias(c) for c in ("cases", "total", "closed")])
    bounds = daily.groupBy("incident_id").agg(F.min("the_date").alias("first"), F.max("the_date").alias("last"))
    days = date_spine(bounds.withColumn("start", F.col("first")), "first", "last", "the_date")
    curve = running_total(days.join(daily, ["incident_id", "the_date"], "left"), "the_date", ["cases", "total", "closed"], ["incident_id"])
    total, closed = F.col("total").cast("double"), F.col("closed").cast("double")
    return curve.select("incident_id", F.datediff("the_date", "start").alias("day"), F.col("cases").cast("long").alias("cases"),
                        total.alias("total_value"), closed.alias("closed_value"),
                        F.when(total != 0, closed / total).alias("closed_share")).orderBy("incident_id", "day")
