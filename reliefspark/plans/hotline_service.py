"""Running the hotline: who still waits for an answer, and when volunteers are needed most."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reliefspark.plans.common import target_calls
from reliefspark.scope import Scope
from reliefspark.sources import Tables

#: Offsets of time zones are multiples of this, so the local hour never changes within such a slot.
SLOT_MINUTES = 15


def callback_list(t: Tables, scope: Scope) -> DataFrame:
    """Callers of the targets' hotlines with unanswered calls after the last one that was answered: how
    many calls wait, since when, and the latest."""
    handled = t.call_statuses.where(F.col("inbound_id").isNotNull()).select(F.col("inbound_id").alias("id")).distinct()
    calls = target_calls(t, scope).select("id", "session_id", "dnis_id", "created_at")
    last = calls.join(handled, "id", "left_semi").groupBy("dnis_id").agg(F.max("created_at").alias("answered_at"))
    waiting = calls.join(handled, "id", "left_anti").join(last, "dnis_id", "left") \
        .where(F.col("answered_at").isNull() | (F.col("created_at") > F.col("answered_at")))
    return waiting.groupBy("dnis_id").agg(
        (F.count_distinct("session_id") + F.count_if(F.col("session_id").isNull())).alias("calls"),
        F.min("created_at").alias("waiting_since"), F.max("created_at").alias("last_call")).orderBy("waiting_since", "dnis_id")


def open_times(periods: DataFrame) -> DataFrame:
    """(incident_id, open_at, close_at): hotline periods with overlapping ones united. Periods without
    an end, or that end before they start, are left out."""
    valid = periods.where(F.col("end_at") > F.col("start_at"))
    order = Window.partitionBy("incident_id").orderBy("start_at", "end_at")
    before = F.max("end_at").over(order.rowsBetween(Window.unboundedPreceding, -1))
    runs = valid.withColumn("new", F.coalesce(F.col("start_at") > before, F.lit(True)).cast("int")) \
        .withColumn("run", F.sum("new").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return runs.groupBy("incident_id", "run").agg(F.min("start_at").alias("open_at"), F.max("end_at").alias("close_at")).drop("run")


def hotline_staffing(t: Tables) -> DataFrame:
    """Per incident, weekday (1: Monday) and hour in its local time: how long the hotline was open, the
    distinct calls then, and calls per open hour."""
    zones = t.incidents.where(F.col("timezone").isNotNull()).select(F.col("id").alias("incident_id"), "timezone")
    times = open_times(t.hotline_periods).join(F.broadcast(zones), "incident_id")

    def local_hour(ts):
        local = F.convert_timezone(F.lit("UTC"), F.col("timezone"), ts)
        return [(F.weekday(local) + 1).alias("weekday"), F.hour(local).alias("hour")]

    step = F.expr(f"interval {SLOT_MINUTES} minutes")
    first = F.date_trunc("hour", "open_at").cast("timestamp_ntz")
    slots = times.select("*", F.explode(F.sequence(first, F.col("close_at"), step)).alias("slot"))
    begin, end = F.greatest("open_at", "slot"), F.least(F.col("close_at"), F.col("slot") + step)
    seconds = F.timestamp_diff("MICROSECOND", begin, end)
    opened = slots.where(end > begin).groupBy("incident_id", *local_hour(F.col("slot"))).agg(
        (F.sum(seconds) / F.lit(3_600_000_000.0)).alias("open_hours"))

    calls = t.calls_in.select("session_id", "created_at", F.explode(F.array_distinct("incident_id")).alias("incident_id"))
    taken = calls.join(times, "incident_id").where((F.col("created_at") >= F.col("open_at")) & (F.col("created_at") < F.col("close_at")))
    counts = taken.groupBy("incident_id", *local_hour(F.col("created_at"))).agg(F.count_distinct("session_id").alias("calls"))
    n = F.coalesce("calls", F.lit(0))
    return opened.join(counts, ["incident_id", "weekday", "hour"], "left").select(
        "incident_id", "weekday", "hour", "open_hours", n.alias("calls"),
        (n / F.col("open_hours")).alias("calls_per_open_hour")).orderBy("incident_id", "weekday", "hour")
