"""Join building blocks: calls paired with the incidents they name, cases
with a closed work item, and events inside a hotline's open hours."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def call_incident_pairs(calls: DataFrame, col: str = "incident_id", name: str = "incident_id") -> DataFrame:
    """One row per call and distinct incident in its ``col`` list, so that
    "the call is about incident x" becomes an equi-join on ``name`` instead
    of an array-membership test in a nested loop. Null or empty lists give
    no rows."""
    others = [c for c in calls.columns if c != col]
    return calls.select(*others, F.explode(F.array_distinct(col)).alias(name))


def cases_with_closed_item(work_items: DataFrame) -> DataFrame:
    """Distinct ``worksite_id`` of cases with a live work item whose status
    is a closed one (status key starting ``closed``)."""
    return work_items.where(F.col("invalidated_at").isNull() & F.col("status_key").startswith("closed")) \
        .select("worksite_id").distinct()


def during_open_hours(events: DataFrame, periods: DataFrame, ts: str = "created_at") -> DataFrame:
    """Events strictly after the earliest opening and strictly before the
    latest closing of ``periods`` (start_at, end_at). The periods reduce to
    one row of bounds, broadcast to the events."""
    bounds = periods.agg(F.min("start_at").alias("_open_at"), F.max("end_at").alias("_close_at"))
    inside = (F.col(ts) > F.col("_open_at")) & (F.col(ts) < F.col("_close_at"))
    return events.join(F.broadcast(bounds), inside).drop("_open_at", "_close_at")
