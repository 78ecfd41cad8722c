"""Every report as a job of ``(spark, root)``: reads the operational tables
stored as ``<root>/<table>.parquet`` and returns the report's DataFrame for the
given scope (default: incidents 21 and 22; states MO, KY, TX)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from reliefspark.plans import (areas, audit, captions, chart_tables, claims, dispatch, forecast, history, hotline, hotline_service,
                              organizations, pace, period, retention, run, shaping, snapshots, spatial, stats, status, svi, waiting,
                              worktypes)
from reliefspark.scope import DEFAULT_SCOPE, Scope
from reliefspark.sources import Tables, report_io, sheet_files
from reliefspark.sources.snapshot_store import SnapshotStore
from reliefspark.streaming import refresh


def cases_by_status(spark: SparkSession, root: str, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    return status.cases_by_status(Tables(spark, root), scope)


def state_cases_by_status(spark: SparkSession, root: str, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    return status.state_cases_by_status(Tables(spark, root), scope)


def worktype_closures(spark: SparkSession, root: str, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    return worktypes.worktype_closures(Tables(spark, root), scope)


def state_worktype_closures(spark: SparkSession, root: str, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    return worktypes.state_worktype_closures(Tables(spark, root), scope)


def worktype_summary(spark: SparkSession, root: str, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    return worktypes.worktype_summary(Tables(spark, root), scope)


def state_worktype_summary(spark: SparkSession, root: str, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    return worktypes.state_worktype_summary(Tables(spark, root), scope)


def needs_met_by_svi(spark: SparkSession, root: str, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    return svi.needs_met_by_svi(Tables(spark, root), scope)


def state_needs_met_by_svi(spark: SparkSession, root: str, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    return svi.state_needs_met_by_svi(Tables(spark, root), scope)


def value_by_svi(spark: SparkSession, root: str, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    return svi.value_by_svi(Tables(spark, root), scope)


def state_value_by_svi(spark: SparkSession, root: str, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    return svi.state_value_by_svi(Tables(spark, root), scope)


def cases_by_area(spark: SparkSession, root: str, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    return areas.cases_by_area(Tables(spark, root), scope)


def county_value(spark: SparkSession, root: str, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    return areas.county_value(Tables(spark, root), scope)


def report_period(spark: SparkSession, root: str, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    t = Tables(spark, root)
    return period.report_period(t, scope)


def analysis_window(spark: SparkSession, root: str, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    t = Tables(spark, root)
    return period.analysis_window(t, scope)


def snapshot_freshness(spark: SparkSession, root: str, scope: Scope = DEFAULT_SCOPE, as_of: dt.datetime | None = None,
                       hours: float = 24, on_stale: str = "warn") -> DataFrame:
    """Freshness of the targets' snapshots at ``as_of`` (default: now); stale
    ones are logged, or stop the job with ``on_stale="stop"``."""
    fresh = period.snapshot_freshness(Tables(spark, root), scope, as_of, hours)
    period.check_freshness(fresh, on_stale)
    return fresh


def days_waiting(spark: SparkSession, root: str, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    t = Tables(spark, root)
    return waiting.days_waiting(t, scope)


def daily_calls(spark: SparkSession, root: str, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    t = Tables(spark, root)
    return hotline.daily_calls(t, scope)


def first_call(spark: SparkSession, root: str, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    t = Tables(spark, root)
    return hotline.first_call(t, scope)


def calls_by_year(spark: SparkSession, root: str, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    t = Tables(spark, root)
    return hotline.calls_by_year(t, scope)


def top_call_orgs(spark: SparkSession, root: str, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    t = Tables(spark, root)
    return hotline.top_call_orgs(t, scope)


def phone_volunteers(spark: SparkSession, root: str, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    t = Tables(spark, root)
    return hotline.phone_volunteers(t, scope)


def daily_active_orgs(spark: SparkSession, root: str, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    t = Tables(spark, root)
    return organizations.daily_active_orgs(t, scope)


def state_daily_active_orgs(spark: SparkSession, root: str, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    t = Tables(spark, root)
    return organizations.state_daily_active_orgs(t, scope)


def orgs_by_year(spark: SparkSession, root: str, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    t = Tables(spark, root)
    return organizations.orgs_by_year(t, scope)


def participating_users(spark: SparkSession, root: str, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    t = Tables(spark, root)
    return organizations.participating_users(t, scope)


def participating_orgs(spark: SparkSession, root: str, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    t = Tables(spark, root)
    return organizations.participating_orgs(t, scope)


def incident_history(spark: SparkSession, root: str, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    t = Tables(spark, root)
    return history.incident_history(t, scope)


def incident_bubbles(spark: SparkSession, root: str, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    t = Tables(spark, root)
    return history.incident_bubbles(t, scope)


def history_insights(spark: SparkSession, root: str, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    t = Tables(spark, root)
    return history.history_insights(t, scope)


def cumulative_status(spark: SparkSession, root: str, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    t = Tables(spark, root)
    return shaping.cumulative_status(status.cases_by_status(t, scope), "cases")


def state_cumulative_status(spark: SparkSession, root: str, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    t = Tables(spark, root)
    return shaping.state_cumulative_status(status.state_cases_by_status(t, scope))


def cumulative_worktypes(spark: SparkSession, root: str, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    t = Tables(spark, root)
    return shaping.cumulative_worktypes(worktypes.worktype_closures(t, scope), worktypes.work_type_keys(t))


def alternate_date_labels(spark: SparkSession, root: str, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    t = Tables(spark, root)
    return shaping.alternate_date_labels(hotline.daily_calls(t, scope))


def complete_svi_bins(spark: SparkSession, root: str, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    t = Tables(spark, root)
    return shaping.complete_svi_bins(svi.needs_met_by_svi(t, scope))


def svi_trend(spark: SparkSession, root: str, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    t = Tables(spark, root)
    return shaping.svi_trend(shaping.complete_svi_bins(svi.needs_met_by_svi(t, scope)))


def worktype_measure(spark: SparkSession, root: str, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    t = Tables(spark, root)
    return shaping.worktype_measure(worktypes.worktype_summary(t, scope), "cases")


def worktype_donuts(spark: SparkSession, root: str, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Write the donut chart tables, one folder per work type, and return them."""
    t = Tables(spark, root)
    return report_io.write_by_work_type(shaping.worktype_donuts(worktypes.worktype_summary(t, scope)),
                                        report_io.scratch_path(spark, "donuts"))


def donut_captions(spark: SparkSession, root: str, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    t = Tables(spark, root)
    return shaping.donut_captions(worktypes.worktype_summary(t, scope))


def county_sheets(spark: SparkSession, root: str, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    t = Tables(spark, root)
    return shaping.county_sheets(areas.county_value(t, scope))


def waiting_profile(spark: SparkSession, root: str, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    t = Tables(spark, root)
    return shaping.waiting_profile(waiting.days_waiting(t, scope))


def points_in_polygons(spark: SparkSession, root: str, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    t = Tables(spark, root)
    return spatial.points_in_polygons(t, scope)


def smallest_containing_area(spark: SparkSession, root: str, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    t = Tables(spark, root)
    return spatial.smallest_containing_area(t, scope)


def capped_sample(spark: SparkSession, root: str, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    t = Tables(spark, root)
    return spatial.capped_sample_job(t, scope)


def cover_stats(spark: SparkSession, root: str, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    t = Tables(spark, root)
    return stats.cover_stats(t, scope)


def history_stats(spark: SparkSession, root: str, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    t = Tables(spark, root)
    return stats.history_stats(t, scope)


def hotline_stats(spark: SparkSession, root: str, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    t = Tables(spark, root)
    return stats.hotline_stats(t, scope)


def volunteer_stats(spark: SparkSession, root: str, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    t = Tables(spark, root)
    return stats.volunteer_stats(t, scope)


def service_stats(spark: SparkSession, root: str, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    t = Tables(spark, root)
    return stats.service_stats(t, scope)


def service_title(spark: SparkSession, root: str, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    t = Tables(spark, root)
    return captions.service_title(t, scope)


def service_insights(spark: SparkSession, root: str, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    t = Tables(spark, root)
    return captions.service_insights(t, scope)


def volunteer_insights(spark: SparkSession, root: str, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    t = Tables(spark, root)
    return captions.volunteer_insights(t, scope)


def state_stats(spark: SparkSession, root: str, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    t = Tables(spark, root)
    return captions.state_stats(t, scope)


def state_insights(spark: SparkSession, root: str, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    t = Tables(spark, root)
    return captions.state_insights(t, scope)


def ingest_work_items(spark: SparkSession, root: str, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Ingest ``<root>/work_items.parquet`` into a fresh folder under the
    checkpoint folder and return the clean table read back."""
    target = report_io.scratch_path(spark, "work_items")
    report_io.ingest_work_items(spark, f"{root}/work_items.parquet", target)
    return report_io.read_work_items(spark, target)


def read_report_csv(spark: SparkSession, root: str, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Write the county value report as CSV and read it back with its
    declared schema (a round trip through the report sink and source)."""
    t = Tables(spark, root)
    report = areas.county_value(t, scope)
    out = report_io.scratch_path(spark, "reports")
    written = report_io.write_report_csv(report, out, "county_summary", "county_value")
    if written.path is None:
        return spark.createDataFrame([], report.schema)
    return report_io.read_report_csv(spark, written.path, report.schema)


def write_state_reports(spark: SparkSession, root: str, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Write every per-state report into per-state CSV folders and return
    what was written (name, path, rows, columns)."""
    t = Tables(spark, root)
    out = report_io.scratch_path(spark, "reports")
    return report_io.manifest_frame(spark, run.write_state_reports(t, scope, out))


def report_manifest(spark: SparkSession, root: str, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Run the incident overview reports and return their audit manifest."""
    t = Tables(spark, root)
    out = report_io.scratch_path(spark, "reports")
    return run.run_reports(t, scope, out, period.newest_refresh(t, scope), categories=["incident_overview"], with_states=False)


def incident_report_run(spark: SparkSession, root: str, scope: Scope = DEFAULT_SCOPE,
                        as_of: dt.datetime | None = None) -> DataFrame:
    """Run the whole report for ``scope`` and return its manifest. The run stops
    if the targets' snapshots are stale at ``as_of``. By default that is their own last
    refresh, so a report on a past incident stops only if it has no snapshots;
    give the current time for a running one."""
    t = Tables(spark, root)
    out = report_io.scratch_path(spark, "reports")
    return run.run_reports(t, scope, out, as_of or period.newest_refresh(t, scope))


def build_snapshots(spark: SparkSession, root: str, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Rebuild the snapshot view of the scope's incidents, stamped with the newest
    work-item change in the data, store it by incident under the checkpoint folder and
    return it as stored."""
    t = Tables(spark, root)
    store = SnapshotStore(spark, report_io.scratch_path(spark, "snapshots"))
    refresh.rebuild_snapshots(t, store, scope, _latest_change(t, scope))
    return store.read()


def refresh_snapshots(spark: SparkSession, root: str, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Refresh the delivered snapshot view for changes in the 12 hours before
    the newest work-item change and return the whole view. Only changed incidents are
    written, to a store under the checkpoint folder."""
    t = Tables(spark, root)
    store = SnapshotStore(spark, report_io.scratch_path(spark, "snapshots"), base=t.snapshots)
    refresh.refresh_snapshots(t, store, scope, _latest_change(t, scope))
    return store.read()


def _latest_change(t: Tables, scope: Scope):
    """Newest created or invalidated time among the scope's work items (one
    small aggregate)."""
    items = t.work_items.where(t.work_items.incident_id.isin(list(scope.incident_ids)))
    row = items.selectExpr("max(greatest(created_at, coalesce(invalidated_at, created_at))) AS m").first()
    return row["m"]


def state_cases_by_area(spark: SparkSession, root: str, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    t = Tables(spark, root)
    return areas.state_cases_by_area(t, scope)


def bubble_labels(spark: SparkSession, root: str, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    t = Tables(spark, root)
    return shaping.bubble_labels(history.incident_bubbles(t, scope))


def volunteer_engagement(spark: SparkSession, root: str, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    t = Tables(spark, root)
    return hotline.volunteer_engagement(t, scope)


def top_volunteers(spark: SparkSession, root: str, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    return hotline.top_volunteers(Tables(spark, root), scope)


def volunteer_locations(spark: SparkSession, root: str, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    return hotline.volunteer_locations(Tables(spark, root), scope)


def volunteer_layer(spark: SparkSession, root: str, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    return shaping.volunteer_layer(hotline.volunteer_locations(Tables(spark, root), scope))


def response_curves(spark: SparkSession, root: str) -> DataFrame:
    return pace.response_curves(Tables(spark, root))


def volunteer_retention(spark: SparkSession, root: str) -> DataFrame:
    return retention.volunteer_retention(Tables(spark, root))


def claim_outcomes(spark: SparkSession, root: str) -> DataFrame:
    return claims.claim_outcomes(Tables(spark, root))


def callback_list(spark: SparkSession, root: str, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    return hotline_service.callback_list(Tables(spark, root), scope)


def hotline_staffing(spark: SparkSession, root: str) -> DataFrame:
    return hotline_service.hotline_staffing(Tables(spark, root))


def source_audit(spark: SparkSession, root: str) -> DataFrame:
    """Check the delivered tables; failing rows go to a quarantine under the checkpoint folder."""
    return audit.source_audit(Tables(spark, root), report_io.scratch_path(spark, "quarantine"))


def state_chart_tables(spark: SparkSession, root: str, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Write the chart tables of the state reports per state and chart under the
    checkpoint folder and return them as stored, without the day labels."""
    charts = chart_tables.state_chart_tables(Tables(spark, root), scope)
    folder = report_io.scratch_path(spark, "charts")
    report_io.write_charts(chart_tables.labelled_days(charts), folder)
    return report_io.read_charts(spark, folder).select(*charts.columns)


def publish_county_sheets(spark: SparkSession, root: str, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Write a sheet per county or city under the checkpoint folder and list what was written."""
    sheets = shaping.county_sheets(areas.county_value(Tables(spark, root), scope))
    return sheet_files.publish_sheets(sheets, report_io.scratch_path(spark, "sheets"))


def county_layer_report(spark: SparkSession, root: str, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    return areas.county_layer_report(Tables(spark, root), scope)


def case_forecast(spark: SparkSession, root: str) -> DataFrame:
    return forecast.case_forecast(Tables(spark, root))


def nearest_volunteers(spark: SparkSession, root: str, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    return dispatch.nearest_volunteers(Tables(spark, root), scope)
