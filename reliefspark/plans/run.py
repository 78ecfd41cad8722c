"""A whole report run: freshness gate, every incident, state and county
report, chart shaping, CSV folders per category and an audit manifest."""

from __future__ import annotations

import datetime as dt
import json
import logging
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame

from reliefspark.plans import (areas, captions, chart_tables, history, hotline, organizations, period, shaping, stats,
                               status, svi, waiting, worktypes)
from reliefspark.scope import Scope
from reliefspark.sources import Tables
from reliefspark.sources.report_io import (WriteResult, manifest_frame, read_charts, write_by_state, write_charts,
                                           write_report_csv)
from reliefspark.sources.sheet_files import HEADER, publish_sheets

log = logging.getLogger(__name__)

Report = Callable[[Tables, Scope], DataFrame]


def _cumulative_value(t: Tables, s: Scope) -> DataFrame:
    return shaping.cumulative_status(status.cases_by_status(t, s), "value")


def _cumulative_cases(t: Tables, s: Scope) -> DataFrame:
    return shaping.alternate_date_labels(shaping.cumulative_status(status.cases_by_status(t, s), "cases"))


# Incident-level reports by output category.
INCIDENT_REPORTS: dict[str, dict[str, Report]] = {
    "incident_overview": {
        "cases_by_status": status.cases_by_status,
        "cumulative_cases": _cumulative_cases,
        "cumulative_value": _cumulative_value,
        "worktype_closures": worktypes.worktype_closures,
        "cumulative_worktypes": lambda t, s: shaping.cumulative_worktypes(
            worktypes.worktype_closures(t, s), worktypes.work_type_keys(t)),
        "worktype_summary": worktypes.worktype_summary,
        "worktype_counts": lambda t, s: shaping.worktype_measure(worktypes.worktype_summary(t, s), "cases"),
        "worktype_donuts": lambda t, s: shaping.worktype_donuts(worktypes.worktype_summary(t, s)),
        "donut_captions": lambda t, s: shaping.donut_captions(worktypes.worktype_summary(t, s)),
        "volunteer_engagement": hotline.volunteer_engagement,
        "daily_active_orgs": lambda t, s: shaping.alternate_date_labels(organizations.daily_active_orgs(t, s)),
        "needs_met_by_svi": lambda t, s: shaping.complete_svi_bins(svi.needs_met_by_svi(t, s)),
        "value_by_svi": lambda t, s: shaping.complete_svi_bins(
            svi.value_by_svi(t, s), {"closed_value": 0.0, "open_claimed_value": 0.0, "open_unclaimed_value": 0.0}),
        "svi_trend": lambda t, s: shaping.svi_trend(shaping.complete_svi_bins(svi.needs_met_by_svi(t, s))),
        "days_waiting": waiting.days_waiting,
        "waiting_profile": lambda t, s: shaping.waiting_profile(waiting.days_waiting(t, s)),
        "cases_by_area": areas.cases_by_area,
        "incident_bubbles": history.incident_bubbles,
        "bubble_labels": lambda t, s: shaping.bubble_labels(history.incident_bubbles(t, s)),
        "orgs_by_year": organizations.orgs_by_year,
        "calls_by_year": hotline.calls_by_year,
    },
    "hotline": {
        "daily_calls": lambda t, s: shaping.alternate_date_labels(hotline.daily_calls(t, s)),
        "first_call": hotline.first_call,
        "top_call_orgs": hotline.top_call_orgs,
        "phone_volunteers": hotline.phone_volunteers,
        "top_volunteers": hotline.top_volunteers,
        "volunteer_layer": lambda t, s: shaping.volunteer_layer(hotline.volunteer_locations(t, s)),
    },
    "general": {
        "incident_history": history.incident_history,
        "participating_orgs": organizations.participating_orgs,
        "participating_users": organizations.participating_users,
    },
    "stats": {
        "cover_stats": stats.cover_stats,
        "history_stats": stats.history_stats,
        "history_insights": history.history_insights,
        "hotline_stats": stats.hotline_stats,
        "volunteer_stats": stats.volunteer_stats,
        "volunteer_insights": captions.volunteer_insights,
        "service_stats": stats.service_stats,
        "service_insights": captions.service_insights,
        "service_title": captions.service_title,
        "state_stats": captions.state_stats,
        "state_insights": captions.state_insights,
    },
    "county_summary": {
        "county_value": areas.county_value,
        "county_sheets": lambda t, s: shaping.county_sheets(areas.county_value(t, s)),
    },
}

# Lists whose length grows with the data (every participating organisation
# or volunteer). They keep their partitioning when written; the other
# reports are chart-sized and written as one file.
GROWING_REPORTS = {"participating_orgs", "participating_users", "volunteer_layer"}

# Reports written once per state that has rows.
STATE_REPORTS: dict[str, Report] = {
    "state_cases_by_status": status.state_cases_by_status,
    "state_cumulative_status": lambda t, s: shaping.state_cumulative_status(status.state_cases_by_status(t, s)),
    "state_worktype_closures": worktypes.state_worktype_closures,
    "state_worktype_summary": worktypes.state_worktype_summary,
    "state_daily_active_orgs": organizations.state_daily_active_orgs,
    "state_cases_by_area": areas.state_cases_by_area,
    "state_needs_met_by_svi": svi.state_needs_met_by_svi,
    "state_value_by_svi": svi.state_value_by_svi,
}


def write_state_reports(t: Tables, scope: Scope, root: str, parallelism: int = 1) -> list[WriteResult]:
    """Write every per-state report into one folder per state with rows,
    ``parallelism`` reports at a time."""
    def one(item: tuple[str, Report]) -> list[WriteResult]:
        name, report = item
        try:
            return write_by_state(report(t, scope), f"{root}/states", name, scope.clean_states)
        except Exception as exc:  # recorded, and the other reports go on
            log.exception("report %s failed", name)
            return [WriteResult(name, None, 0, 0, repr(exc))]
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        return [r for part in pool.map(one, STATE_REPORTS.items()) for r in part]


def _write_one(t: Tables, scope: Scope, root: str, category: str, name: str, report: Report) -> WriteResult:
    """Write one report; a failure is recorded in its result, not raised."""
    try:
        return write_report_csv(report(t, scope), root, category, name, single_file=name not in GROWING_REPORTS)
    except Exception as exc:  # a failed report is recorded; the run goes on
        log.exception("report %s failed", name)
        return WriteResult(name, None, 0, 0, repr(exc))


def _recorded(name: str, path: str, write: Callable[[], tuple[int, int]]) -> WriteResult:
    """The result of a write that returns its rows and columns; a failure is recorded, not raised."""
    try:
        return WriteResult(name, path, *write())
    except Exception as exc:
        log.exception("report %s failed", name)
        return WriteResult(name, None, 0, 0, repr(exc))


def _write_state_charts(t: Tables, scope: Scope, path: str) -> WriteResult:
    """The state reports as chart tables, one per state and chart."""
    def write() -> tuple[int, int]:
        charts = chart_tables.labelled_days(chart_tables.state_chart_tables(t, scope))
        write_charts(charts, path)
        return read_charts(t.spark, path).count(), len(charts.columns)
    return _recorded("state_charts", path, write)


def _write_county_sheets(t: Tables, scope: Scope, path: str) -> WriteResult:
    """One publishing sheet per county or city; rows are the sheets written."""
    def write() -> tuple[int, int]:
        return publish_sheets(shaping.county_sheets(areas.county_value(t, scope)), path).count(), len(HEADER)
    return _recorded("county_sheet_files", path, write)


def run_reports(t: Tables, scope: Scope, root: str, as_of: dt.datetime | None = None, on_stale: str = "stop",
                categories: list[str] | None = None, with_states: bool = True, parallelism: int = 4) -> DataFrame:
    """Run the report set for ``scope`` into ``root`` and return the manifest
    (one row per output: rows, columns, error). A failing report is recorded
    and the run continues. The manifest, freshness and analysis window are
    also saved as JSON under ``root/manifest``. The run stops before the first
    report if the targets' snapshots are stale at ``as_of`` (default: now), or only
    warns with ``on_stale="warn"``.

    ``parallelism`` reports are submitted at a time from driver threads, so
    the many small reports keep a large cluster busy; the manifest lists
    outputs in report order either way."""
    started = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    # Intermediates several reports share (period cases and their valued
    # items) are computed once for the run and released at its end.
    t = t.sharing()
    try:
        return _run(t, scope, root, started, as_of, on_stale, categories, with_states, parallelism)
    finally:
        t.release_shared()


def _run(t: Tables, scope: Scope, root: str, started: dt.datetime, as_of: dt.datetime | None, on_stale: str,
         categories: list[str] | None, with_states: bool, parallelism: int) -> DataFrame:
    fresh = period.snapshot_freshness(t, scope, as_of)
    fresh_rows = period.check_freshness(fresh, on_stale)
    chosen = [(category, name, report) for category, reports in INCIDENT_REPORTS.items()
              if not categories or category in categories for name, report in reports.items()]
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        results: list[WriteResult] = list(pool.map(lambda c: _write_one(t, scope, root, *c), chosen))
    if with_states:
        results += write_state_reports(t, scope, root, parallelism)
        results.append(_write_state_charts(t, scope, f"{root}/state_charts"))
        results.append(_write_county_sheets(t, scope, f"{root}/county_sheets"))
    manifest = manifest_frame(t.spark, results)
    window = [r.asDict() for r in period.analysis_window(t, scope).collect()]
    audit = {
        "incident_ids": list(scope.incident_ids), "states": scope.clean_states,
        "started_at": started.isoformat(), "finished_at": dt.datetime.now(dt.timezone.utc).replace(tzinfo=None).isoformat(),
        "outputs": len(results), "failed": sum(1 for r in results if r.error),
        "total_rows": sum(r.rows for r in results),
        "freshness": [{k: (v.isoformat() if hasattr(v, "isoformat") else v) for k, v in r.asDict().items()}
                      for r in fresh_rows],
        "analysis_window": [{k: (v.isoformat() if hasattr(v, "isoformat") else v) for k, v in w.items()} for w in window],
    }
    t.spark.createDataFrame([(json.dumps(audit),)], "audit string").coalesce(1).write.mode("errorifexists") \
        .text(f"{root}/manifest/run")
    manifest.coalesce(1).write.mode("errorifexists").json(f"{root}/manifest/outputs")
    return manifest
