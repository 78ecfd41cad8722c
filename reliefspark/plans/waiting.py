"""How long households waited: days from a case's creation to each closing
work item."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reliefspark.operators.filters import local_date
from reliefspark.operators.spine import fill_spine, int_spine
from reliefspark.scope import Scope
from reliefspark.sources import Tables

MICROS_PER_DAY = 86_400_000_000


def days_waiting(t: Tables, scope: Scope, max_day: int = 30) -> DataFrame:
    """Histogram of whole days from case creation to each live closing item,
    days 0..max_day (always max_day + 1 rows). A wait of 30.4 days
    belongs to day 30; longer and negative waits are left out.

    The window starts at the earliest target start, as a local date in the
    alphabetically first target zone, and runs 60 days. Items are counted,
    not cases, and repeated item rows count each time."""
    ids = list(scope.incident_ids)
    targets = t.incidents.where(F.col("id").isin(ids))
    window = targets.agg(F.min("start_at").alias("s"), F.min("timezone").alias("tz")).select(
        "tz", local_date(F.col("s"), F.col("tz")).alias("w_start")).withColumn(
        "w_end", F.date_add("w_start", scope.days - 1))
    cases = (t.worksites.where(F.col("incident_id").isin(ids) & F.col("invalidated_at").isNull())
             .select(F.col("id").alias("worksite_id"), F.col("created_at").alias("case_at"))
             .crossJoin(F.broadcast(window))
             .where(local_date(F.col("case_at"), F.col("tz")).between(F.col("w_start"), F.col("w_end")))
             .select("worksite_id", "case_at"))
    items = t.work_items.where(F.col("incident_id").isin(ids) & F.col("invalidated_at").isNull() & F.col("status_key").startswith("closed")) \
        .select("worksite_id", F.col("created_at").alias("item_at"))
    waits = cases.join(items, "worksite_id").select(
        (F.timestamp_diff("MICROSECOND", F.col("case_at"), F.col("item_at")) / F.lit(float(MICROS_PER_DAY))).alias("wait"))
    counts = waits.where((F.col("wait") >= 0) & (F.col("wait") < max_day + 1)).groupBy(F.floor("wait").cast("int").alias("day")) \
        .agg(F.count(F.lit(1)).alias("count"))
    return fill_spine(int_spine(t.spark, 0, max_day, "day"), counts, ["day"], {"count": 0}) \
        .select("day", F.col("count").cast("long").alias("count")).orderBy("day")
