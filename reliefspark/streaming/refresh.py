"""Incremental refresh of the stored snapshot view.

A refresh looks for cases with a work-item version created or invalidated (or the case
itself created or withdrawn) since the incident's rows were last built, and at
least in the trailing look-back. Only incidents with such cases are written again:
rows of changed cases are rebuilt, the others are carried over. An incident whose
reporting period moved is rebuilt whole. A run stopped midway leaves the last published
version valid and is simply run again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reliefspark.plans.period import report_period
from reliefspark.plans.snapshots import build_snapshots
from reliefspark.scope import Scope
from reliefspark.session import checkpointed
from reliefspark.sources import Tables
from reliefspark.sources.snapshot_store import Part, SnapshotStore


def changed_cases(t: Tables, since: dict[int, dt.datetime], as_of: dt.datetime) -> DataFrame:
    """(incident_id, worksite_id) of cases touched after their incident's ``since``, up to ``as_of``."""
    starts = F.broadcast(t.spark.createDataFrame(list(since.items()), "incident_id int, since timestamp_ntz"))
    end = F.lit(as_of).cast("timestamp_ntz")

    def touched(rows: DataFrame, case: str) -> DataFrame:
        near = rows.where(F.col("incident_id").isin(list(since))).join(starts, "incident_id")
        return near.where(((F.col("created_at") > F.col("since")) & (F.col("created_at") <= end))
                          | ((F.col("invalidated_at") > F.col("since")) & (F.col("invalidated_at") <= end))) \
            .select("incident_id", F.col(case).alias("worksite_id"))

    return touched(t.work_items, "worksite_id").union(touched(t.worksites, "id")).distinct()


def _period_starts(t: Tables, scope: Scope) -> dict[int, dt.date | None]:
    rows = report_period(t, scope).where(F.col("incident_id").isNotNull()).collect()  # one per target
    return {r["incident_id"]: r["period_start"] for r in rows}


def _sound_in_base(t: Tables, store: SnapshotStore, scope: Scope, ids: Sequence[int]) -> set[int]:
    """Incidents that the delivered view holds with an analysis flag that fits their reporting period."""
    periods = F.broadcast(report_period(t, scope).where(F.col("incident_id").isNotNull()))
    fits = F.col("is_within_analysis") == F.coalesce(
        F.col("the_date").between(F.col("period_start"), F.col("period_end")), F.lit(False))
    flags = store.base.where(F.col("incident_id").isin(list(ids))).join(periods, "incident_id") \
        .groupBy("incident_id").agg(F.bool_and(fits).alias("sound"))
    return {r["incident_id"] for r in flags.where("sound").collect()}


def rebuild_snapshots(t: Tables, store: SnapshotStore, scope: Scope, as_of: dt.datetime) -> None:
    """Build the scope's incidents anew and store them. The files of all other incidents stay as they are."""
    starts = _period_starts(t, scope)
    store.replace(build_snapshots(t, scope, as_of), [Part(i, None, starts.get(i), as_of) for i in scope.incident_ids])


def refresh_snapshots(t: Tables, store: SnapshotStore, scope: Scope, as_of: dt.datetime, hours: float = 12) -> list[int]:
    """Bring the scope's incidents up to ``as_of`` and return those whose files were written.

    Incidents already refreshed for ``as_of`` or later are left alone. Changes of
    lookups and polygons aren't looked for; rebuild the incidents after them."""
    known = store.parts()
    ids = [i for i in dict.fromkeys(scope.incident_ids) if i not in known or known[i].as_of < as_of]
    if not ids:
        return []
    scope = replace(scope, incident_ids=tuple(ids))
    starts = _period_starts(t, scope)
    sound = {i for i in ids if i in known and known[i].period_start == starts.get(i)}
    fresh = [i for i in ids if i not in known]
    if fresh:
        sound |= _sound_in_base(t, store, scope, fresh)
    earliest = as_of - dt.timedelta(hours=hours)
    changed = checkpointed(changed_cases(
        t, {i: min(earliest, known[i].as_of) if i in known else earliest for i in ids}, as_of))
    touched = {r[0] for r in changed.select("incident_id").distinct().collect()} & sound
    whole = [i for i in ids if i not in sound]

    rows = None
    if whole:
        rows = build_snapshots(t, replace(scope, incident_ids=tuple(whole)), as_of)
    if touched:
        cases = changed.select("worksite_id")
        built = build_snapshots(t, replace(scope, incident_ids=tuple(sorted(touched))), as_of, cases)
        carried = store.read(sorted(touched)).join(cases, "worksite_id", "left_anti")
        built = built.unionByName(carried)
        rows = built if rows is None else rows.unionByName(built)
    written = sorted({*whole, *touched})
    # An unchanged incident of the delivered view has no part of its own yet and needs none.
    noted = [Part(i, None, starts.get(i), as_of) for i in written]
    noted += [replace(known[i], as_of=as_of) for i in ids if i in known and i not in written]
    store.replace(rows, noted)
    return written
