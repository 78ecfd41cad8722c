"""Whether volunteers come back: cohorts by first active year, followed through later years."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reliefspark.sources import Tables


def volunteer_retention(t: Tables) -> DataFrame:
    """Per cohort of volunteers who were first active in a year, and each year in which any of them was active:
    how many were. Writing a work item and handling a call both count as activity."""
    def years(rows: DataFrame, user: str) -> DataFrame:
        known = rows.where(F.col(user).isNotNull() & F.col("created_at").isNotNull())
        return known.select(F.col(user).alias("user_id"), F.year("created_at").alias("year"))

    active = years(t.work_items, "work_type_created_by").union(years(t.call_statuses, "created_by")).distinct()
    first = active.withColumn("cohort_year", F.min("year").over(Window.partitionBy("user_id")))  # a few years per volunteer
    counts = first.groupBy("cohort_year", (F.col("year") - F.col("cohort_year")).alias("years_later")) \
        .agg(F.count("*").alias("active_volunteers"))
    size = F.first("active_volunteers").over(Window.partitionBy("cohort_year").orderBy("years_later"))
    return counts.withColumn("cohort_size", size).select(
        "cohort_year", "years_later", "cohort_size", "active_volunteers",
        (F.col("active_volunteers") / F.col("cohort_size")).alias("retention")).orderBy("cohort_year", "years_later")
