"""Which county polygons contain each case, and the case sample used for
spatial counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reliefspark.operators.sampling import capped_sample
from reliefspark.operators.spatial import case_points, location_shapes, points_in_shapes, smallest_containing
from reliefspark.scope import COUNTY_LAYER, OFFICIAL_BOUNDARY_CREATOR, Scope
from reliefspark.sources import Tables


def official_counties(t: Tables) -> DataFrame:
    return t.locations.where((F.col("type_id") == COUNTY_LAYER) & (F.col("created_by") == OFFICIAL_BOUNDARY_CREATOR))


def points_in_polygons(t: Tables, scope: Scope) -> DataFrame:
    """Every official county polygon containing each geocoded case (all cases
    in the table). One row per case and polygon, in no particular order: a
    global sort of a row-per-case result would only add a full shuffle."""
    hits = points_in_shapes(case_points(t.worksites), location_shapes(official_counties(t)))
    return hits.select("worksite_id", "location_id")


def smallest_containing_area(t: Tables, scope: Scope) -> DataFrame:
    """Per geocoded case, the smallest county-layer polygon (any creator)
    that contains it."""
    counties = t.locations.where(F.col("type_id") == COUNTY_LAYER)
    return smallest_containing(case_points(t.worksites), counties)


def live_target_cases(t: Tables, scope: Scope) -> DataFrame:
    return t.worksites.where(F.col("incident_id").isin(list(scope.incident_ids)) & F.col("invalidated_at").isNull())


def sampled_cases(t: Tables, scope: Scope, cap: int | None = None) -> DataFrame:
    """Live target cases, at most ``cap`` (default ``scope.sample_cap``) per
    stored state, every case without a state."""
    cap = scope.sample_cap if cap is None else cap
    return capped_sample(live_target_cases(t, scope), "state", "id", cap, scope.seed)


def capped_sample_job(t: Tables, scope: Scope) -> DataFrame:
    """(worksite_id, state) of the capped case sample."""
    return sampled_cases(t, scope).select(F.col("id").alias("worksite_id"), "state")
