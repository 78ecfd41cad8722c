"""Hotline reports: calls over time, leaderboards of organisations and
volunteers, caller area codes and volunteer positions.

A phone call is one ``session_id`` in ``calls_in`` (a call may leave several
rows); a call belongs to every incident in its ``incident_id`` array.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reliefspark.operators.joins import call_incident_pairs
from reliefspark.operators.filters import calls_for_incidents, local_date, peer_incidents
from reliefspark.operators.ranking import leaderboard
from reliefspark.operators.spine import date_spine, fill_spine
from reliefspark.plans.period import overall_period
from reliefspark.scope import Scope
from reliefspark.sources import Tables


def daily_calls(t: Tables, scope: Scope) -> DataFrame:
    """Distinct calls per local day over the whole reporting period, zero
    filled. Every matching call is dated in each target's zone, so a call
    near midnight can count on two days."""
    ids = list(scope.incident_ids)
    period = overall_period(t, scope)
    zones = t.incidents.where(F.col("id").isin(ids)).select("timezone")
    calls = calls_for_incidents(t.calls_in, ids).select("session_id", "created_at")
    dated = calls.crossJoin(F.broadcast(zones)).select(
        "session_id", local_date(F.col("created_at"), F.col("timezone")).alias("creation_date"))
    in_period = dated.join(F.broadcast(period), F.col("creation_date").between(F.col("period_start"), F.col("period_end")))
    counts = in_period.groupBy("creation_date").agg(F.count_distinct("session_id").alias("phone_calls"))
    spine = date_spine(period, "period_start", "period_end")
    return fill_spine(spine, counts, ["creation_date"], {"phone_calls": 0}) \
        .select("creation_date", F.col("phone_calls").cast("long").alias("phone_calls")).orderBy("creation_date")


def first_call(t: Tables, scope: Scope) -> DataFrame:
    """The earliest call handling ever recorded (one row, null if none)."""
    return t.call_statuses.agg(F.min("created_at").alias("created_at"))


def calls_by_year(t: Tables, scope: Scope) -> DataFrame:
    """Distinct calls per year (UTC) over the peer incidents of the target's
    group, in thousands to one decimal."""
    peers = peer_incidents(t.incidents, scope.incident_ids, scope.incident_type).select(F.col("id").alias("iid"))
    calls = call_incident_pairs(t.calls_in.select("session_id", "created_at", "incident_id"), name="iid")
    matched = calls.join(F.broadcast(peers), "iid", "left_semi")
    per_year = matched.groupBy(F.year("created_at").alias("year")).agg(F.count_distinct("session_id").alias("n"))
    return per_year.select(
        F.col("year").cast("int").alias("year"),
        F.round(F.col("n").cast("decimal(20,0)") / F.lit(1000), 1).cast("double").alias("phone_calls")).orderBy("year")


def target_handlings(t: Tables, scope: Scope) -> DataFrame:
    """Call-status rows that handled an inbound call of a target incident
    (each once)."""
    calls = calls_for_incidents(t.calls_in, scope.incident_ids).select(F.col("id").alias("inbound_id"))
    return t.call_statuses.join(calls, "inbound_id", "left_semi")


def _org_names(t: Tables) -> DataFrame:
    users = t.users.select(F.col("id").alias("user_id"), "organization_id")
    orgs = t.organizations.select(F.col("id").alias("organization_id"), "name")
    return users.join(orgs, "organization_id", "left").select("user_id", "organization_id", "name")


def top_call_orgs(t: Tables, scope: Scope, k: int = 20) -> DataFrame:
    """Top organisations by call handlings on the targets' calls; handlers
    without a known organisation form one null-named group."""
    h = target_handlings(t, scope).select(F.col("created_by").alias("user_id"))
    named = h.join(_org_names(t), "user_id", "left")
    counts = named.groupBy("name").agg(F.count(F.lit(1)).alias("call_count"))
    top = leaderboard(counts, [F.col("call_count").desc(), F.col("name").asc_nulls_last()], k)
    return top.select(F.col("rank").cast("int"), "name", "call_count").orderBy("rank")


DEFAULT_PHONE_WINDOW = (dt.datetime(2024, 9, 24), dt.datetime(2024, 10, 8))


def phone_volunteers(t: Tables, scope: Scope, start: dt.datetime = DEFAULT_PHONE_WINDOW[0],
                     end: dt.datetime = DEFAULT_PHONE_WINDOW[1], k: int = 7) -> DataFrame:
    """Top volunteers by call handlings strictly between two instants (UTC),
    any incident, with name and organisation."""
    rows = t.call_statuses.where(
        (F.col("created_at") > F.lit(start).cast("timestamp_ntz"))
        & (F.col("created_at") < F.lit(end).cast("timestamp_ntz")) & F.col("created_by").isNotNull())
    counts = rows.groupBy(F.col("created_by").alias("user_id")).agg(F.count(F.lit(1)).alias("call_count"))
    top = leaderboard(counts, [F.col("call_count").desc(), F.col("user_id").asc()], k)
    users = t.users.select(F.col("id").alias("user_id"), "first_name", "last_name", "organization_id")
    orgs = t.organizations.select(F.col("id").alias("organization_id"), "name")
    out = top.join(users, "user_id", "left").join(orgs, "organization_id", "left")
    return out.select("call_count", "user_id", "first_name", "last_name", "name", "rank") \
        .orderBy("rank").drop("rank")


# Location type of the area-code polygon layer.
AREA_CODE_LAYER = 32


def _calls_with_area_codes(t: Tables, scope: Scope, area_code_layer: int = AREA_CODE_LAYER) -> DataFrame:
    """Target calls with the caller's area code (characters 2-4 of the number
    with its country code) and the area code's place and polygon."""
    numbers = t.phone_numbers.select(
        F.col("id").alias("dnis_id"),
        F.substring(F.col("dnis").cast("string"), 2, 3).try_cast("int").alias("area_code"))
    codes = t.area_codes.select(F.col("code").alias("area_code"), "location_name", "location_id")
    layer = t.locations.where(F.col("type_id") == area_code_layer).select(
        F.col("id").alias("location_id"), F.col("name").alias("polygon_name"), "poly", "geom")
    calls = calls_for_incidents(t.calls_in, scope.incident_ids).select("session_id", "dnis_id")
    return calls.join(numbers, "dnis_id").join(codes, "area_code").join(layer, "location_id")


def top_area_codes(t: Tables, scope: Scope, k: int = 20, area_code_layer: int = AREA_CODE_LAYER) -> DataFrame:
    """Top caller area codes by distinct calls of the targets, labelled
    ``<code>: <place>, <ST>``."""
    rows = _calls_with_area_codes(t, scope, area_code_layer)
    label = F.concat(F.col("area_code").cast("string"), F.lit(": "), F.col("location_name"), F.lit(", "),
                     F.right(F.col("polygon_name"), F.lit(2)))
    counts = rows.groupBy(label.alias("area_code")).agg(F.count_distinct("session_id").alias("call_count"))
    top = leaderboard(counts, [F.col("call_count").desc(), F.col("area_code").asc_nulls_last()], k)
    return top.select(F.col("rank").cast("int"), "area_code", "call_count").orderBy("rank")


def call_heatmap(t: Tables, scope: Scope, area_code_layer: int = AREA_CODE_LAYER) -> DataFrame:
    """Distinct target calls per caller area code with the area code's
    polygons. Calls are counted per (place, code, polygon id) and the
    polygons attached afterwards, so no binary column is a grouping key."""
    rows = _calls_with_area_codes(t, scope, area_code_layer)
    counts = rows.groupBy(F.col("location_name").alias("area_name"), "area_code", "location_id").agg(
        F.count_distinct("session_id").alias("calls"))
    shapes = t.locations.where(F.col("type_id") == area_code_layer).select(F.col("id").alias("location_id"), "geom", "poly")
    return counts.join(shapes, "location_id").select("area_name", "area_code", "geom", "poly", "calls") \
        .orderBy(F.col("calls").desc(), "area_code")


def _handling_counts(t: Tables, scope: Scope) -> DataFrame:
    from reliefspark.plans.common import all_target_handlings
    return all_target_handlings(t, scope).where(F.col("created_by").isNotNull()).groupBy(
        F.col("created_by").alias("user_id")).agg(F.count(F.lit(1)).alias("call_count"))


def latest_positions(t: Tables) -> DataFrame:
    """Each user's most recent non-null position fix (WKB point)."""
    from reliefspark.operators.latest import latest_per_key
    fixes = t.user_locations.where(F.col("point").isNotNull())
    return latest_per_key(fixes, ["user_id"], [F.col("created_at").desc_nulls_last(), F.col("id").desc()]) \
        .select("user_id", "point")


def volunteer_locations(t: Tables, scope: Scope) -> DataFrame:
    """Every user who handled a target call, with organisation, latest
    position (may be null), sign-in address and call count, most calls
    first."""
    counts = _handling_counts(t, scope)
    users = t.users.select(F.col("id").alias("user_id"), "first_name", "last_name", "organization_id", "current_sign_in_ip")
    orgs = t.organizations.select(F.col("id").alias("organization_id"), F.col("name").alias("organization_name"))
    out = counts.join(users, "user_id").join(orgs, "organization_id", "left").join(latest_positions(t), "user_id", "left")
    return out.select("user_id", "first_name", "last_name", "organization_name", "point", "current_sign_in_ip",
                      "call_count").orderBy(F.col("call_count").desc(), "user_id")


def top_volunteers(t: Tables, scope: Scope, k: int = 6) -> DataFrame:
    """Top hotline volunteers of the targets by call handlings, with the
    county of their latest position (``Location Unknown`` if none), the month
    of their first handling in any incident and their organisation
    (``Independent`` if none)."""
    from reliefspark.operators.spatial import smallest_containing
    from reliefspark.functions.geometry import point
    from reliefspark.plans.spatial import official_counties
    counts = _handling_counts(t, scope)
    users = t.users.select(F.col("id").alias("user_id"), "first_name", "last_name", "organization_id")
    orgs = t.organizations.select(F.col("id").alias("organization_id"), F.col("name").alias("organization"))
    top = leaderboard(counts.join(users, "user_id"), [F.col("call_count").desc(), F.col("user_id")], k)
    first = t.call_statuses.join(F.broadcast(top.select(F.col("user_id").alias("created_by"))), "created_by", "left_semi") \
        .groupBy(F.col("created_by").alias("user_id")).agg(F.min("created_at").alias("first_at"))
    top = top.join(first, "user_id", "left")
    counties = official_counties(t).where(F.col("name").rlike(".*, [A-Z]{2}$") & (F.length("name") > 4)
                                          & ~F.col("name").like("%Time Zone%"))
    pts = latest_positions(t).join(top.select("user_id"), "user_id", "left_semi") \
        .select("user_id", point("point").alias("p")).where(F.col("p.x").isNotNull()) \
        .select("user_id", F.col("p.x").alias("x"), F.col("p.y").alias("y"))
    where = smallest_containing(pts, counties, keys=("user_id",)).select(
        "user_id", F.regexp_replace("name", " County, ([A-Z]{2})$", ", $1")
        .alias("location"))
    out = top.join(where, "user_id", "left").join(orgs, "organization_id", "left")
    return out.select(
        F.col("rank").cast("int"), F.concat_ws(" ", "first_name", "last_name").alias("name"),
        F.coalesce("location", F.lit("Location Unknown")).alias("location"),
        F.date_format("first_at", "MMMM yyyy").alias("member_since"),
        F.coalesce("organization", F.lit("Independent")).alias("organization"), "call_count").orderBy("rank")


def volunteer_engagement(t: Tables, scope: Scope) -> DataFrame:
    """Daily volunteer engagement of the target incidents, times one hundred.

    Uses the stored engagement table when present. Otherwise engagement is
    derived from activity: per incident and local day of its reporting
    period, the volunteers who wrote work items or handled its calls, as a
    share of that incident's busiest day."""
    ids = list(scope.incident_ids)
    if t.has("engagement"):
        rows = t.engagement.where(F.col("incident_id").isin(ids))
        return rows.select("incident_id", F.col("the_date").alias("creation_date"),
                           (F.col("velocity") * 100).alias("engagement")).orderBy("creation_date", "incident_id")
    from reliefspark.plans.period import report_period
    periods = report_period(t, scope).where(F.col("incident_id").isNotNull())
    zones = t.incidents.where(F.col("id").isin(ids)).select(F.col("id").alias("incident_id"), "timezone")
    authors = t.work_items.where(F.col("incident_id").isin(ids)).select(
        "incident_id", F.col("work_type_created_by").alias("user_id"), "created_at")
    calls = call_incident_pairs(calls_for_incidents(t.calls_in, ids).select("incident_id", "id")) \
        .where(F.col("incident_id").isin(ids))
    handlers = t.call_statuses.join(calls.withColumnRenamed("id", "inbound_id"), "inbound_id") \
        .select("incident_id", F.col("created_by").alias("user_id"), "created_at")
    acts = authors.unionByName(handlers).where(F.col("user_id").isNotNull()).join(F.broadcast(zones), "incident_id") \
        .withColumn("creation_date", local_date(F.col("created_at"), F.col("timezone"))) \
        .join(F.broadcast(periods), "incident_id") \
        .where(F.col("creation_date").between(F.col("period_start"), F.col("period_end")))
    daily = acts.groupBy("incident_id", "creation_date").agg(F.count_distinct("user_id").alias("active"))
    from pyspark.sql import Window
    peak = F.max("active").over(Window.partitionBy("incident_id"))
    return daily.select("incident_id", "creation_date", F.round(F.col("active") / peak * 100, 2).alias("engagement")) \
        .orderBy("creation_date", "incident_id")
