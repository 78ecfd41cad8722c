"""Organisation reports: who was active when, deployments over the years,
and the back-cover and marketing lists of participants."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reliefspark.operators.joins import call_incident_pairs, during_open_hours
from reliefspark.operators.filters import (calls_for_incidents, in_states, incident_group, live_snapshots,
                                           local_date, target_group)
from reliefspark.operators.spine import fill_spine, literal_column
from reliefspark.plans.common import all_target_handlings
from reliefspark.scope import EXCLUDED_ORGANIZATION_ID, Scope
from reliefspark.sources import Tables

# Organisation types listed on the back cover even without recorded work.
ALWAYS_LISTED_TYPES = ("orgType.government", "orgType.voad", "orgType.coad")


def _stored_window(t: Tables, scope: Scope) -> DataFrame:
    """First and last date of the stored analysis flag over the targets
    (invalidated rows included); one row."""
    return t.snapshots.where(F.col("incident_id").isin(list(scope.incident_ids)) & F.col("is_within_analysis")) \
        .agg(F.min("the_date").alias("lo"), F.max("the_date").alias("hi"))


def _user_org_activity(t: Tables, scope: Scope) -> DataFrame:
    """(date, organisation) pairs of users who wrote work items or took
    inbound calls of the targets, dated in the incident's zone and limited to
    the stored analysis window. Invalidated item versions count."""
    ids = list(scope.incident_ids)
    targets = t.incidents.where(F.col("id").isin(ids)).select(F.col("id").alias("iid"), "timezone")
    users = t.users.select(F.col("id").alias("user_id"), "organization_id")
    items = t.work_items.where(F.col("incident_id").isin(ids)).select(
        F.col("incident_id").alias("iid"), F.col("work_type_created_by").alias("user_id"), "created_at")
    calls = call_incident_pairs(calls_for_incidents(t.calls_in, ids).select(
        "incident_id", F.col("created_by").alias("user_id"), "created_at"), name="iid")
    acts = items.unionByName(calls).join(F.broadcast(targets), "iid")
    dated = acts.select("user_id", local_date(F.col("created_at"), F.col("timezone")).alias("date_active"))
    window = _stored_window(t, scope)
    in_window = dated.join(F.broadcast(window), F.col("date_active").between(F.col("lo"), F.col("hi")))
    return in_window.join(users, "user_id").where(F.col("organization_id").isNotNull()) \
        .select("date_active", "organization_id")


def _case_org_activity(live: DataFrame, by: Sequence[str]) -> DataFrame:
    """(date, organisation) of each snapshot row's reporter and claimer, from
    one pass over the rows."""
    both = F.explode(F.array(F.col("ww_reported_by"), F.col("wwwtsp_claimed_by")))
    return live.select(*by, F.col("the_date").alias("date_active"), both.alias("organization_id")) \
        .where(F.col("organization_id").isNotNull())


def daily_active_orgs(t: Tables, scope: Scope) -> DataFrame:
    """Distinct organisations active on each live snapshot date: case
    reporters and claimers, plus organisations of users who wrote work items
    or took calls on that local date. The service account is left out."""
    live = live_snapshots(t.snapshots, scope.incident_ids)
    dates = live.select(F.col("the_date").alias("creation_date")).distinct()
    acts = _case_org_activity(live, []).unionByName(_user_org_activity(t, scope)) \
        .where(F.col("organization_id") != EXCLUDED_ORGANIZATION_ID)
    counts = acts.groupBy(F.col("date_active").alias("creation_date")).agg(
        F.count_distinct("organization_id").alias("organizations"))
    return fill_spine(dates, counts, ["creation_date"], {"organizations": 0}) \
        .select("creation_date", F.col("organizations").cast("long")).orderBy("creation_date")


def state_daily_active_orgs(t: Tables, scope: Scope) -> DataFrame:
    """Per listed state: like ``daily_active_orgs`` but reporters and claimers
    only count in the state of the case; work-item authors, call takers and
    the date list apply to every state."""
    live = live_snapshots(t.snapshots, scope.incident_ids)
    dates = live.select(F.col("the_date").alias("creation_date")).distinct()
    states = literal_column(t.spark, scope.clean_states, "state").distinct()
    case_acts = _case_org_activity(in_states(live, scope.states), ["state"])
    user_acts = _user_org_activity(t, scope).distinct().crossJoin(F.broadcast(states))
    acts = case_acts.unionByName(user_acts).where(F.col("organization_id") != EXCLUDED_ORGANIZATION_ID)
    counts = acts.groupBy("state", F.col("date_active").alias("creation_date")).agg(
        F.count_distinct("organization_id").alias("organizations"))
    spine = states.crossJoin(dates)
    return fill_spine(spine, counts, ["state", "creation_date"], {"organizations": 0}) \
        .select("state", "creation_date", F.col("organizations").cast("long")).orderBy("state", "creation_date")


def orgs_by_year(t: Tables, scope: Scope) -> DataFrame:
    """Approved, live deployments per approval year to live incidents of the
    target's group (rows, not distinct organisations). Years run from the
    first to the last approval year in the whole table."""
    grp = target_group(t.incidents, scope.incident_ids, scope.incident_type).select("incident_group")
    incidents = t.incidents.where(F.col("invalidated_at").isNull()).select(
        F.col("id").alias("incident_id"), incident_group(F.col("incident_type")).alias("incident_group")) \
        .join(F.broadcast(grp), "incident_group", "left_semi")
    approved = t.deployments.where(F.col("approved_at").isNotNull())
    counted = approved.where(F.col("invalidated_at").isNull()).join(incidents, "incident_id", "left_semi") \
        .groupBy(F.year("approved_at").alias("year")).agg(F.count(F.lit(1)).alias("organizations"))
    years = approved.agg(F.min(F.year("approved_at")).alias("lo"), F.max(F.year("approved_at")).alias("hi")) \
        .where(F.col("lo").isNotNull()).select(F.explode(F.sequence("lo", "hi")).alias("year"))
    return fill_spine(years, counted, ["year"], {"organizations": 0}) \
        .select(F.col("year").cast("int"), F.col("organizations").cast("long")).orderBy("year")


def participating_users(t: Tables, scope: Scope) -> DataFrame:
    """Volunteers who wrote work items of the targets (invalidated versions
    included) or handled their inbound or outbound calls, who belong to an organisation and
    are not deleted, with the organisation's name; by last then first name."""
    authors = t.work_items.where(F.col("incident_id").isin(list(scope.incident_ids))).select(F.col("work_type_created_by").alias("id"))
    handlers = all_target_handlings(t, scope).select(F.col("created_by").alias("id"))
    users = t.users.where(F.col("organization_id").isNotNull() & (F.col("is_deleted") == F.lit(False)))
    chosen = users.join(authors.unionByName(handlers), "id", "left_semi")
    orgs = t.organizations.select(F.col("id").alias("organization_id"), "name")
    return chosen.join(orgs, "organization_id", "left").select(
        "id", "first_name", "last_name", "email", "organization_id", "name") \
        .orderBy(F.col("last_name").asc_nulls_last(), F.col("first_name").asc_nulls_last(), "id")


def participating_orgs(t: Tables, scope: Scope) -> DataFrame:
    """Every organisation that took part in the targets: reporters of live
    cases, claimers and organisations of item authors (invalidated versions
    included), organisations of inbound call takers and of outbound callers
    during the hotline's open period, and live government, VOAD and COAD
    deployments. Distinct cases touched per organisation and group, by type
    then count."""
    ids = list(scope.incident_ids)
    user_org = t.users.select(F.col("id").alias("user_id"), "organization_id")
    org_ids = t.organizations.select(F.col("id").alias("organization_id"))
    case_id = F.col("worksite_id")
    reporters = t.worksites.where(F.col("incident_id").isin(ids) & F.col("invalidated_at").isNull()) \
        .select(F.col("reported_by").alias("organization_id"), F.col("id").alias("worksite_id"))
    # Claimers and the organisations of item authors from one pass over the
    # items; an author counts only through an organisation that exists.
    author_org = user_org.join(org_ids, "organization_id").select(
        F.col("user_id").alias("work_type_created_by"), F.col("organization_id").alias("author_org"))
    items = t.work_items.where(F.col("incident_id").isin(ids)).select(
        case_id, "work_type_claimed_by", "work_type_created_by").join(author_org, "work_type_created_by", "left")
    claimers_and_authors = items.select(
        F.explode(F.array(F.col("work_type_claimed_by"), F.col("author_org"))).alias("organization_id"), case_id)
    takers = calls_for_incidents(t.calls_in, ids).select(F.col("created_by").alias("user_id")) \
        .join(user_org, "user_id").select("organization_id", F.lit(None).cast("long").alias("worksite_id"))
    callers = during_open_hours(t.calls_out, t.hotline_periods.where(F.col("incident_id").isin(ids))) \
        .select(F.col("created_by").alias("user_id")).join(user_org, "user_id") \
        .select("organization_id", F.lit(None).cast("long").alias("worksite_id"))
    types = t.organizations.select(F.col("id").alias("organization_id"), "type_t")
    deployed = t.deployments.where(F.col("incident_id").isin(ids) & F.col("invalidated_at").isNull()) \
        .join(types, "organization_id").where(F.col("type_t").isin(list(ALWAYS_LISTED_TYPES))) \
        .select("organization_id", F.lit(None).cast("long").alias("worksite_id"))
    acts = reporters.unionByName(claimers_and_authors).unionByName(takers) \
        .unionByName(callers).unionByName(deployed) \
        .where(F.col("organization_id").isNotNull() & (F.col("organization_id") != EXCLUDED_ORGANIZATION_ID))
    counts = acts.groupBy("organization_id").agg(F.count_distinct("worksite_id").alias("worksite_count"))
    orgs = t.organizations.select(F.col("id").alias("organization_id"), "name", "type_t")
    groups = t.org_memberships.join(t.org_groups.select(F.col("id").alias("group_id"), F.col("name").alias("group_name")),
                                    "group_id").select("organization_id", "group_name")
    out = counts.join(orgs, "organization_id", "left").join(groups, "organization_id", "left")
    return out.select(
        "organization_id", "name", F.replace(F.col("type_t"), F.lit("orgType."), F.lit("")).alias("org_type"),
        "worksite_count", "group_name",
    ).orderBy(F.col("org_type").asc_nulls_last(), F.col("worksite_count").desc(), "organization_id")
