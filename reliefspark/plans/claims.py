"""How organisations' claims of work end."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reliefspark.scope import EXCLUDED_ORGANIZATION_ID
from reliefspark.sources import Tables


def claim_outcomes(t: Tables) -> DataFrame:
    """Per organisation: its claims, how many were finished, given up or are still open, and the mean days to finish.

    A claim is an unbroken run of versions of one job (a work type on a case) that
    name the same organisation. It is finished if one of them is closed, and given up if it isn't and the
    job goes on without it. Rows with the same id are copies: they follow each other within a job, so they
    neither begin nor end a claim, and needn't be removed."""
    items = t.work_items.where(F.col("work_type_key").isNotNull()).select(
        "worksite_id", "work_type_key", "id", "created_at", F.col("work_type_claimed_by").alias("organization_id"),
        F.col("status_key").startswith("closed").alias("closed"))
    job = Window.partitionBy("worksite_id", "work_type_key")
    order = job.orderBy("created_at", "id")
    begins = ~F.col("organization_id").eqNullSafe(F.lag("organization_id").over(order))
    runs = items.withColumn("begins", begins.cast("int")).withColumn("goes_on", F.lead("id").over(order).isNotNull()) \
        .withColumn("run", F.sum("begins").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    claims = runs.where(F.col("organization_id").isNotNull() & (F.col("organization_id") != EXCLUDED_ORGANIZATION_ID)) \
        .groupBy("worksite_id", "work_type_key", "run", "organization_id").agg(
            F.min("created_at").alias("start"), F.min(F.when(F.col("closed"), F.col("created_at"))).alias("finish"),
            F.bool_and("goes_on").alias("goes_on"))
    days = F.timestamp_diff("MICROSECOND", F.col("start"), F.col("finish")) / F.lit(86_400_000_000.0)
    finished = F.col("finish").isNotNull()
    per_org = claims.groupBy("organization_id").agg(
        F.count("*").alias("claims"), F.count_if(finished).alias("finished"),
        F.count_if(~finished & F.col("goes_on")).alias("given_up"), F.count_if(~finished & ~F.col("goes_on")).alias("still_open"),
        F.avg(days).alias("mean_days"))
    names = t.organizations.select(F.col("id").alias("organization_id"), "name")
    return per_org.join(names, "organization_id", "left").select(
        "organization_id", "name", "claims", "finished", "given_up", "still_open", "mean_days").orderBy("organization_id")
