"""Whom to ask for help: the volunteers nearest to cases that nobody has claimed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reliefspark.functions.geometry import point
from reliefspark.operators.latest import latest_per_key
from reliefspark.operators.nearest import nearest_neighbours
from reliefspark.operators.spatial import case_points
from reliefspark.scope import Scope
from reliefspark.sources import Tables


def unclaimed_cases(t: Tables) -> DataFrame:
    """Live cases of any incident with live work that is open and that no organisation has claimed."""
    is_open = t.work_statuses.where(F.col("primary_state") == "open").select(F.col("status").alias("status_key"))
    items = t.work_items.where(F.col("invalidated_at").isNull() & F.col("work_type_claimed_by").isNull())
    waiting = items.join(is_open, "status_key", "left_semi").select(F.col("worksite_id").alias("id"))
    return t.worksites.where(F.col("invalidated_at").isNull()).join(waiting, "id", "left_semi")


def volunteer_points(t: Tables) -> DataFrame:
    """(user_id, x, y) of volunteers who are not deleted: their latest readable position. A fix without a time counts as the latest."""
    fixes = t.user_locations.select("user_id", "id", "created_at", point("point").alias("p")).where(F.col("p.x").isNotNull())
    latest = latest_per_key(fixes, ["user_id"], [F.col("created_at").desc_nulls_first(), F.col("id").desc()])
    active = t.users.where(~F.col("is_deleted")).select(F.col("id").alias("user_id"))
    return latest.join(active, "user_id", "left_semi").select("user_id", F.col("p.x").alias("x"), F.col("p.y").alias("y"))


def nearest_volunteers(t: Tables, scope: Scope, k: int = 3) -> DataFrame:
    """The ``k`` nearest volunteers of each unclaimed case, however far away.
    A volunteer may be listed for many cases."""
    cases = case_points(unclaimed_cases(t)).withColumnRenamed("worksite_id", "point_id")
    found = nearest_neighbours(cases, volunteer_points(t).withColumnRenamed("user_id", "other_id"), k)
    return found.select(F.col("point_id").alias("worksite_id"), "nearness", F.col("other_id").alias("user_id"), "distance_km")
