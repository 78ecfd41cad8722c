"""Intermediates shared by the stat sheets and captions: cases created in
the reporting period, their valued work items, the counties that contain a
sample of them, and the handlings of the targets' calls."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reliefspark.operators.filters import calls_for_incidents, earliest_target, local_date
from reliefspark.operators.spatial import case_points, location_shapes, points_in_shapes
from reliefspark.plans.period import overall_period
from reliefspark.plans.spatial import official_counties
from reliefspark.scope import Scope
from reliefspark.sources import Tables


def period_cases(t: Tables, scope: Scope, one_zone: bool = False) -> DataFrame:
    """Live target cases created (local date) within the overall reporting
    period. Each case is dated in its incident's zone, or with
    ``one_zone`` in the earliest target's zone for all cases. Shared by the
    reports over one catalog."""
    key = ("period_cases", tuple(scope.incident_ids), scope.days, one_zone)
    return t.shared(key, lambda: _period_cases(t, scope, one_zone))


def period_items(t: Tables, scope: Scope) -> DataFrame:
    """``valued_items`` of ``period_cases``: the valued work items of the
    period's cases, shared by the stat and caption sheets of one catalog."""
    key = ("period_items", tuple(scope.incident_ids), scope.days)
    return t.shared(key, lambda: valued_items(t, period_cases(t, scope), scope.incident_ids))


def _period_cases(t: Tables, scope: Scope, one_zone: bool) -> DataFrame:
    ids = list(scope.incident_ids)
    period = overall_period(t, scope)
    cases = t.worksites.where(F.col("incident_id").isin(ids) & F.col("invalidated_at").isNull())
    if one_zone:
        zone = earliest_target(t.incidents, ids).select(F.col("timezone").alias("tz"))
        cases = cases.crossJoin(F.broadcast(zone))
    else:
        zones = t.incidents.where(F.col("id").isin(ids)).select(F.col("id").alias("incident_id"), F.col("timezone").alias("tz"))
        cases = cases.join(F.broadcast(zones), "incident_id")
    dated = cases.withColumn("local_day", local_date(F.col("created_at"), F.col("tz"))).crossJoin(F.broadcast(period))
    return dated.where(F.col("local_day").between(F.col("period_start"), F.col("period_end"))) \
        .drop("tz", "period_start", "period_end")


def valued_items(t: Tables, cases: DataFrame, incident_ids: Sequence[int] | None = None) -> DataFrame:
    """Cases left-joined to their work items with each item's dollar value,
    completion and primary state. Liveness of items is tested after the
    join: a case without items keeps one row of nulls, a case whose items
    are all invalidated drops out. Give ``incident_ids`` if all cases belong to
    these incidents, so the items of others aren't read."""
    types = t.work_types.select(F.col("key").alias("work_type_key"), F.col("commercial_value").alias("value"))
    statuses = t.work_statuses.select(F.col("status").alias("status_key"), F.col("completed_by_anybody").alias("completion"),
                                      "primary_state")
    source = t.work_items if incident_ids is None else t.work_items.where(F.col("incident_id").isin(list(incident_ids)))
    items = source.select(
        "worksite_id", F.col("id").alias("item_id"), "work_type_key", "status_key", "work_type_claimed_by",
        "work_type_created_by", F.col("created_at").alias("item_created_at"), F.col("invalidated_at").alias("item_invalidated_at"))
    joined = cases.withColumnRenamed("id", "worksite_id").join(items, "worksite_id", "left") \
        .where(F.col("item_invalidated_at").isNull())
    return joined.join(types, "work_type_key", "left").join(statuses, "status_key", "left")


def each_item_once(items: DataFrame) -> DataFrame:
    """Valued items without the copies of those delivered more than once. A
    case without items keeps its row."""
    return items.dropDuplicates(["worksite_id", "item_id"])


def county_hits(t: Tables, cases: DataFrame, states: Sequence[str] | None) -> DataFrame:
    """Official counties containing each of the cases, limited to counties
    whose name ends in a listed state when ``states`` is given.
    Columns: worksite_id, location_id, name."""
    counties = official_counties(t)
    if states:
        wanted = [s.replace(" ", "") for s in states if s and s.replace(" ", "")]
        counties = counties.where(F.right(F.col("name"), F.lit(2)).isin(wanted))
    hits = points_in_shapes(case_points(cases), location_shapes(counties))
    return hits.select("worksite_id", "location_id", "name")


def county_state(name) -> F.Column:
    """Two-letter state code at the end of a county name, or null."""
    code = F.right(name, F.lit(2))
    return F.when(name.isNotNull() & (F.length(name) > 2) & code.rlike("^[A-Z]{2}$"), code)


def target_calls(t: Tables, scope: Scope) -> DataFrame:
    return calls_for_incidents(t.calls_in, scope.incident_ids)


def all_target_handlings(t: Tables, scope: Scope) -> DataFrame:
    """Call-status rows whose inbound call or outbound call belongs to a
    target incident (each row once)."""
    inbound = target_calls(t, scope).select(F.col("id").alias("inbound_id"))
    outbound = calls_for_incidents(t.calls_out, scope.incident_ids).select(F.col("id").alias("outbound_id"))
    s = t.call_statuses
    by_in = s.join(inbound, "inbound_id", "left_semi")
    by_out = s.join(outbound, "outbound_id", "left_semi")
    return by_in.unionByName(by_out).dropDuplicates(["id"])


def approved_orgs(t: Tables, incident_ids: DataFrame) -> DataFrame:
    """Distinct organisations with an approved, live deployment to one of the
    given incidents (a one-column ``incident_id`` frame)."""
    d = t.deployments.where(F.col("approved_at").isNotNull() & F.col("invalidated_at").isNull())
    return d.join(incident_ids, "incident_id", "left_semi").select("organization_id").where(
        F.col("organization_id").isNotNull()).distinct()
