"""Rebuild of the denormalised snapshot view from the operational tables.

One row per work-item version of a live case of the chosen incidents:
``the_date`` is the version's local date, value and completion come from
the lookups, ``is_within_analysis`` uses the incident's own reporting
period, the running claim count numbers the claimed versions of the case so
far, and the geography is the smallest containing county, city and postal
polygon of the case's location.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from reliefspark.operators.filters import local_date
from reliefspark.operators.spatial import case_points, location_shapes, points_in_shapes
from reliefspark.plans.period import report_period
from reliefspark.scope import CITY_LAYER, COUNTY_LAYER, POSTAL_LAYER, Scope
from reliefspark.sources import SCHEMAS, Tables

LAYER_COLUMNS = {COUNTY_LAYER: "home_local_division_name", CITY_LAYER: "home_city_name",
                 POSTAL_LAYER: "home_postal_code_name"}


def case_geography(t: Tables, cases: DataFrame) -> DataFrame:
    """Per case: the name of the smallest containing county, city and postal
    polygon (null where none). One spatial join covers the three layers."""
    layers = t.locations.where(F.col("type_id").isin(list(LAYER_COLUMNS)))
    hits = points_in_shapes(case_points(cases), location_shapes(layers))
    best = hits.groupBy("worksite_id", "type_id").agg(
        F.min(F.struct("area", "location_id", "name")).alias("b"))
    return best.groupBy("worksite_id").agg(*[
        F.max(F.when(F.col("type_id") == layer, F.col("b.name"))).alias(col) for layer, col in LAYER_COLUMNS.items()])


def build_snapshots(t: Tables, scope: Scope, as_of: dt.datetime | None = None,
                    case_filter: DataFrame | None = None) -> DataFrame:
    """The snapshot view for the scope's incidents (optionally only the cases
    in ``case_filter``, a one-column ``worksite_id`` frame)."""
    ids = list(scope.incident_ids)
    cases = t.worksites.where(F.col("incident_id").isin(ids) & F.col("invalidated_at").isNull())
    if case_filter is not None:
        cases = cases.join(case_filter.withColumnRenamed("worksite_id", "id"), "id", "left_semi")
    periods = report_period(t, scope).where(F.col("incident_id").isNotNull())
    zones = t.incidents.where(F.col("id").isin(ids)).select(F.col("id").alias("incident_id"), "timezone")
    items = t.work_items.where(F.col("incident_id").isin(ids)).dropDuplicates().select(
        F.col("id").alias("snapshot_id"), "worksite_id", "work_type_key", "status_key",
        F.col("work_type_claimed_by").alias("wwwtsp_claimed_by"), "created_at", "invalidated_at")
    case_cols = cases.select(F.col("id").alias("worksite_id"), "incident_id", F.col("reported_by").alias("ww_reported_by"))
    types = t.work_types.select(F.col("key").alias("work_type_key"), F.col("commercial_value").alias("work_type_value"))
    statuses = t.work_statuses.select(F.col("status").alias("status_key"),
                                      F.col("completed_by_anybody").alias("percent_closed_hash"))
    rows = case_cols.join(items, "worksite_id").join(F.broadcast(zones), "incident_id") \
        .join(periods, "incident_id", "left").join(types, "work_type_key", "left").join(statuses, "status_key", "left")
    day = local_date(F.col("created_at"), F.col("timezone"))
    claimed_so_far = F.sum(F.when(F.col("wwwtsp_claimed_by").isNotNull(), 1).otherwise(0)).over(
        Window.partitionBy("worksite_id").orderBy(F.col("created_at").asc_nulls_last(), "snapshot_id")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    stamp = F.lit(as_of).cast("timestamp_ntz") if as_of is not None else F.localtimestamp()
    versions = rows.select(
        "snapshot_id", "incident_id", "worksite_id", "work_type_key", day.alias("the_date"), "created_at",
        stamp.alias("updated_at"), "invalidated_at",
        F.coalesce(day.between(F.col("period_start"), F.col("period_end")), F.lit(False)).alias("is_within_analysis"),
        "work_type_value", "percent_closed_hash", "wwwtsp_claimed_by", "ww_reported_by",
        claimed_so_far.cast("long").alias("running_count_claimed_worksite"))
    geo = case_geography(t, cases)
    out = versions.join(geo, "worksite_id", "left")
    return out.select(*[f.name for f in SCHEMAS["snapshots"].fields])
