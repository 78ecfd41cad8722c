"""Stat sheets for the report's cover, history, hotline, volunteer and
service pages: ordered ``(sort_order, stat_name, value)`` rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reliefspark.functions.text import key_title, money_short, thousands
from reliefspark.operators.aggregates import activity_span, ordered_list, share_of_total, total_duration
from reliefspark.operators.filters import incident_group, peer_incidents, target_group
from reliefspark.operators.joins import call_incident_pairs
from reliefspark.operators.sheets import stat_sheet
from reliefspark.plans.common import (all_target_handlings, approved_orgs, county_hits, county_state,
                                      each_item_once, period_cases, period_items, target_calls, valued_items)
from reliefspark.plans.period import overall_period
from reliefspark.scope import EXCLUDED_WORK_TYPES_WIDE, Scope
from reliefspark.sources import Tables


def _one(df: DataFrame, expr, name: str) -> DataFrame:
    return df.agg(expr.alias(name))


def _target_ids(t: Tables, scope: Scope) -> DataFrame:
    return t.spark.createDataFrame([(int(i),) for i in scope.incident_ids], "incident_id int")


def _distinct_sessions(calls: DataFrame, name: str) -> DataFrame:
    return calls.agg(F.count_distinct("session_id").alias(name))


def work_type_shares(items: DataFrame) -> DataFrame:
    """One row: ``Trees: 40% Tarp: 10%`` over live items of charted work
    types, largest share first."""
    rows = items.where(F.col("item_id").isNotNull() & F.col("work_type_key").isNotNull()
                       & ~F.col("work_type_key").isin(list(EXCLUDED_WORK_TYPES_WIDE)))
    counts = share_of_total(rows.groupBy("work_type_key").agg(F.count(F.lit(1)).alias("n")), "n")
    text = F.concat(key_title(F.col("work_type_key")), F.lit(": "), F.col("pct").cast("string"), F.lit("%"))
    return ordered_list(counts, [], [-F.col("n"), F.col("work_type_key")], text, " ", "shares")


def cover_stats(t: Tables, scope: Scope, incidents_per_target: bool = False) -> DataFrame:
    """Front-cover sheet: incidents of the type, calls, organisations, cases
    in the period, value of closed work, counties, states and work-type
    shares.

    The incident count includes retired incidents up to the latest target.
    ``incidents_per_target=True`` multiplies it by the number of targets."""
    ids = list(scope.incident_ids)
    grp = target_group(t.incidents, ids, scope.incident_type).select("incident_group")
    latest = t.incidents.where(F.col("id").isin(ids)).agg(F.max("start_at").alias("latest_start"),
                                                          F.count(F.lit(1)).alias("n_targets"))
    same = t.incidents.withColumn("incident_group", incident_group(F.col("incident_type"))) \
        .join(F.broadcast(grp), "incident_group", "left_semi").crossJoin(F.broadcast(latest)) \
        .where(F.col("start_at") <= F.col("latest_start"))
    factor = F.first("n_targets") if incidents_per_target else F.lit(1)
    incidents = same.agg((F.count(F.lit(1)) * F.coalesce(factor, F.lit(1))).alias("incidents"))
    calls = _distinct_sessions(target_calls(t, scope), "calls")
    orgs = approved_orgs(t, _target_ids(t, scope)).agg(F.count(F.lit(1)).alias("orgs"))
    cases = period_cases(t, scope)
    items = each_item_once(period_items(t, scope))
    case_stats = items.agg(F.count_distinct("worksite_id").alias("cases"),
                           F.coalesce(F.sum(F.col("value") * F.col("completion")), F.lit(0)).alias("closed_value"))
    hits = county_hits(t, cases, scope.clean_states or None)
    counties = hits.agg(F.count_distinct("location_id").alias("counties"))
    if scope.clean_states:
        states = t.spark.range(1).select(F.lit(", ".join(scope.clean_states)).alias("states"))
    else:
        states = cases.where(F.col("state").isNotNull() & (F.col("state") != "")).agg(
            F.array_join(F.array_sort(F.collect_set("state")), ", ").alias("states"))
    shares = work_type_shares(items)
    wide = [incidents.select(thousands(F.col("incidents")).alias("incidents")),
            calls.select(thousands(F.col("calls")).alias("calls")),
            orgs.select(thousands(F.col("orgs")).alias("orgs")),
            case_stats.select(thousands(F.col("cases")).alias("cases"),
                              F.concat(F.lit("$"), thousands(F.col("closed_value"))).alias("closed_value")),
            counties.select(thousands(F.col("counties")).alias("counties")), states, shares]
    return stat_sheet(wide, [
        ("incidents", "Incidents of this type"),
        ("calls", "Hotline calls"),
        ("orgs", "Organizations participating"),
        ("cases", "Total cases"),
        ("closed_value", "Value of volunteer services"),
        ("counties", "Counties affected"),
        ("states", "States affected"),
        ("shares", "Share of each work type requested"),
    ])


def history_stats(t: Tables, scope: Scope) -> DataFrame:
    """Seven stats over every peer incident of the target's group (live,
    starting no later than the earliest target): incidents, states and
    counties reached (cases by containing county), approved
    organisations, live cases, distinct calls and the value of closed work."""
    peers = peer_incidents(t.incidents, scope.incident_ids, scope.incident_type).select(F.col("id").alias("incident_id"))
    cases = t.worksites.where(F.col("invalidated_at").isNull()).join(F.broadcast(peers), "incident_id", "left_semi")
    hits = county_hits(t, cases, None)
    geo = hits.agg(F.count_distinct(county_state(F.col("name"))).alias("states"),
                   F.count_distinct("location_id").alias("counties"))
    orgs = approved_orgs(t, peers).agg(F.count(F.lit(1)).alias("orgs"))
    n_cases = cases.agg(F.count(F.lit(1)).alias("cases"))
    calls = call_incident_pairs(t.calls_in.select("session_id", "incident_id")) \
        .join(F.broadcast(peers), "incident_id", "left_semi").agg(F.count_distinct("session_id").alias("calls"))
    items = each_item_once(valued_items(t, cases))
    value = items.where((F.col("value") > 0) & (F.col("completion") > 0)).agg(
        F.coalesce(F.sum(F.col("value") * F.col("completion")), F.lit(0)).alias("v"))
    money = F.when(F.col("v") == 0, F.lit("$0")).otherwise(
        F.concat(F.lit("$"), F.format_number(F.round(F.col("v"), 0), 0)))
    n_incidents = peers.agg(F.count_distinct("incident_id").alias("incidents"))
    wide = [n_incidents.select(thousands(F.col("incidents")).alias("incidents")),
            geo.select(thousands(F.col("states")).alias("states"), thousands(F.col("counties")).alias("counties")),
            orgs.select(thousands(F.col("orgs")).alias("orgs")),
            n_cases.select(thousands(F.col("cases")).alias("cases")),
            calls.select(thousands(F.col("calls")).alias("calls")),
            value.select(money.alias("value"))]
    return stat_sheet(wide, [
        ("incidents", "Incidents of this type"),
        ("states", "States affected by incidents of this type"),
        ("counties", "Counties affected by incidents of this type"),
        ("orgs", "Organizations responding to incidents of this type"),
        ("cases", "Cases in incidents of this type"),
        ("calls", "Calls in incidents of this type"),
        ("value", "Value of volunteer services"),
    ])


def _interval_text(days: F.Column, micros: F.Column) -> F.Column:
    """``45 days 03:00:00``: days and time of day summed separately."""
    secs = F.floor(micros / 1_000_000)
    return F.format_string("%d days %02d:%02d:%02d", days, F.floor(secs / 3600), F.floor(secs % 3600 / 60), secs % 60)


def hotline_stats(t: Tables, scope: Scope, call_length_text: str | None = None) -> DataFrame:
    """Hotline sheet: distinct calls, volunteers who handled them, call
    length (a caller-supplied figure; the data holds no durations), their
    organisations, total time the hotline was open and the mean span from a
    volunteer's first to last handling."""
    calls = _distinct_sessions(target_calls(t, scope), "calls")
    handled = all_target_handlings(t, scope).where(F.col("created_by").isNotNull())
    # Volunteers, their organisations and the mean service span all come from
    # one per-volunteer aggregate, read once.
    users = t.users.select(F.col("id").alias("created_by"), "organization_id")
    per_user = activity_span(handled, "created_by", "created_at").join(users, "created_by", "left")
    mean = F.round(F.avg("days").cast("decimal(38,6)"), 1)
    service = F.when(mean.isNull(), F.lit("0 days")).when(mean < 1, F.lit("< 1 day")) \
        .otherwise(F.concat(mean.cast("string"), F.lit(" days")))
    team = per_user.agg(thousands(F.count(F.lit(1))).alias("volunteers"),
                        thousands(F.count_distinct("organization_id")).alias("orgs"), service.alias("service"))
    periods = t.hotline_periods.where(F.col("incident_id").isin(list(scope.incident_ids)))
    open_time = total_duration(periods, "start_at", "end_at").select(
        F.when(F.col("days").isNotNull(), _interval_text(F.col("days"), F.col("micros"))).alias("open_time"))
    length = t.spark.range(1).select(F.lit(call_length_text).cast("string").alias("length"))
    wide = [calls.select(thousands(F.col("calls")).alias("calls")), team, length, open_time]
    return stat_sheet(wide, [
        ("calls", "Hotline Calls"),
        ("volunteers", "Hotline Volunteers"),
        ("length", "Average Call Length"),
        ("orgs", "Hotline Organizations"),
        ("open_time", "Time Hotline Open"),
        ("service", "Average Hotline Service"),
    ])


def volunteer_stats(t: Tables, scope: Scope) -> DataFrame:
    """Volunteer page: states and counties reached (period cases by
    containing official county in the listed states), distinct calls, cases
    in the period, approved organisations and households with any completed
    work. All cases are dated in the earliest target's zone."""
    cases = period_cases(t, scope, one_zone=True)
    hits = county_hits(t, cases, scope.clean_states or None)
    geo = hits.agg(F.count_distinct(county_state(F.col("name"))).alias("states"),
                   F.count_distinct("location_id").alias("counties"))
    calls = _distinct_sessions(target_calls(t, scope), "calls")
    n_cases = cases.agg(F.count(F.lit(1)).alias("cases"))
    orgs = approved_orgs(t, _target_ids(t, scope)).agg(F.count(F.lit(1)).alias("orgs"))
    helped = valued_items(t, cases, scope.incident_ids).where(F.col("completion") > 0).agg(F.count_distinct("worksite_id").alias("helped"))
    wide = [geo.select(thousands(F.col("states")).alias("states"), thousands(F.col("counties")).alias("counties")),
            calls.select(thousands(F.col("calls")).alias("calls")),
            n_cases.select(thousands(F.col("cases")).alias("cases")),
            orgs.select(thousands(F.col("orgs")).alias("orgs")),
            helped.select(thousands(F.col("helped")).alias("helped"))]
    return stat_sheet(wide, [
        ("states", "States Count"),
        ("counties", "Counties Count"),
        ("calls", "Hotline Calls Count"),
        ("cases", "Cases Count"),
        ("orgs", "Responding Organizations Count"),
        ("helped", "Households Helped"),
    ])


def service_stats(t: Tables, scope: Scope) -> DataFrame:
    """Value of closed work on cases of the period, in total and per day of
    the period, as short money text (null when no item has a value)."""
    items = period_items(t, scope).where(F.col("item_id").isNotNull())
    total = items.agg(F.sum(F.col("value") * F.col("completion")).alias("v"))
    period = overall_period(t, scope).select((F.datediff("period_end", "period_start") + 1).alias("days"))
    both = total.crossJoin(period).select(
        money_short(F.col("v")).alias("total"),
        money_short(F.col("v").cast("decimal(38,6)") / F.col("days")).alias("daily"))
    return stat_sheet([both], [
        ("total", "Commercial Value of Volunteer Services"),
        ("daily", "Commercial Value of Volunteer Services Daily"),
    ])
