"""How large an incident will get, from its first two weeks and the course of earlier ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reliefspark.sources import Tables


def case_forecast(t: Tables, early_days: int = 14, days: int = 60) -> DataFrame:
    """Per incident: its cases after ``early_days`` and after ``days``, and the number expected then.

    The cases so far grow as those of the earlier incidents did, taken together, whose ``days`` had ended by the
    time of the forecast. Without any such incident, nothing is expected. Withdrawn cases count,
    so later withdrawals change nothing."""
    incidents = t.incidents.select(F.col("id").alias("incident_id"), "start_at",
                                   (F.col("start_at") + F.make_dt_interval(F.lit(early_days))).alias("cut_off"),
                                   (F.col("start_at") + F.make_dt_interval(F.lit(days))).alias("ended_at"))
    created = t.worksites.select("incident_id", "created_at").join(F.broadcast(incidents), "incident_id")
    counts = created.groupBy("incident_id").agg(F.count_if(F.col("created_at") < F.col("cut_off")).alias("so_far"),
                                                F.count_if(F.col("created_at") < F.col("ended_at")).alias("actual"))
    known = incidents.join(counts, "incident_id", "left").fillna(0, ["so_far", "actual"])
    # One row per incident on both sides, so this join stays small.
    earlier = known.select(F.col("incident_id").alias("other"), F.col("ended_at").alias("other_ended"),
                           F.col("so_far").alias("other_so_far"), F.col("actual").alias("other_actual"))
    learned = known.select("incident_id", "cut_off").join(
        earlier, (F.col("other") != F.col("incident_id")) & (F.col("other_ended") <= F.col("cut_off"))) \
        .groupBy("incident_id").agg(F.sum("other_so_far").alias("a"), F.sum("other_actual").alias("b"), F.count("*").alias("n"))
    grown = F.when(F.col("a") > 0, F.col("so_far") * F.col("b") / F.col("a")).otherwise(F.col("so_far") + F.col("b") / F.col("n"))
    return known.join(learned, "incident_id", "left").select(
        "incident_id", F.col("so_far").alias("cases_so_far"), grown.cast("double").alias("expected_cases"),
        F.col("actual").alias("actual_cases")).orderBy("incident_id")
