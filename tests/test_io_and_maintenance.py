"""Sinks, sources and table maintenance: report CSV round trips, per-state
folders, the work-item ingest, the freshness gate, the capped case sample
and the incremental snapshot refresh."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from reliefspark import jobs
from reliefspark.plans import period, snapshots, spatial
from reliefspark.scope import Scope
from reliefspark.sources import SCHEMAS, Tables
from reliefspark.sources.snapshot_store import Part, SnapshotStore
from reliefspark.streaming import refresh

from conftest import duck_over


def _same_multiset(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


# ---- report CSV sink and source -------------------------------------------

REPORT_SCHEMA = "state string, name string, cases bigint, value double, day date"


# ---- work-item ingest --------------------------------------------------------


# ---- freshness gate ----------------------------------------------------------

def test_snapshot_freshness_matches_direct_aggregates(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    duck = duck_over(folder)
    per = {r[0]: r[1:] for r in duck.execute(
        "SELECT incident_id, max(the_date), max(updated_at), count(*) FROM snapshots "
        "WHERE incident_id IN (21, 22) GROUP BY 1").fetchall()}
    newest = max(v[1] for v in per.values())
    t = Tables(spark, folder)
    scope = Scope(incident_ids=(22, 21, 22, 999_999))

    as_of = newest + dt.timedelta(hours=10)
    rows = {r["incident_id"]: r for r in period.snapshot_freshness(t, scope, as_of).collect()}
    assert sorted(rows) == [21, 22, 999_999]
    for i in (21, 22):
        r = rows[i]
        assert (r["last_snapshot_date"], r["last_updated_at"], r["row_count"]) == per[i]
        assert not r["is_missing"]
        assert r["age_hours"] == pytest.approx((as_of - per[i][1]).total_seconds() / 3600)
    missing = rows[999_999]
    assert missing["is_missing"] and missing["row_count"] == 0 and missing["age_hours"] is None
    assert all(r["is_fresh"] for r in rows.values())

    stale = period.snapshot_freshness(t, scope, newest + dt.timedelta(hours=24))
    assert not any(r["is_fresh"] for r in stale.collect())
    with pytest.raises(period.StaleSnapshotsError):
        period.check_freshness(stale, on_stale="stop")
    assert len(period.check_freshness(stale, on_stale="warn")) == 3

    nothing = period.snapshot_freshness(t, Scope(incident_ids=(999_999,)), as_of).collect()
    assert len(nothing) == 1 and nothing[0]["is_fresh"] is False


# ---- capped case sample --------------------------------------------------------

@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_capped_sample_takes_min_of_cap_and_stratum(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    cap = 5
    scope = Scope(sample_cap=cap)
    t = Tables(spark, root)
    got = spatial.capped_sample_job(t, scope)
    rows = got.collect()
    ids = [r["worksite_id"] for r in rows]
    assert len(ids) == len(set(ids))

    duck = duck_over(root)
    live = dict(duck.execute(
        "SELECT id, state FROM worksites WHERE incident_id IN (21, 22) AND invalidated_at IS NULL").fetchall())
    assert set(ids) <= set(live)
    assert all(r["state"] == live[r["worksite_id"]] for r in rows)
    sizes = {}
    for s in live.values():
        sizes[s] = sizes.get(s, 0) + 1
    drawn = {}
    for r in rows:
        drawn[r["state"]] = drawn.get(r["state"], 0) + 1
    for s, n in sizes.items():
        assert drawn.get(s, 0) == (n if s is None else min(cap, n)), s

    again = {r["worksite_id"] for r in spatial.capped_sample_job(Tables(spark, root), scope).collect()}
    assert again == set(ids)


# ---- snapshot rebuild and incremental refresh --------------------------------------

def _tables_as_of(t: Tables, instant: dt.datetime) -> Tables:
    """The operational tables as they stood at ``instant``: later rows are
    absent and later withdrawals not yet made."""
    ts = F.lit(instant).cast("timestamp_ntz")

    def as_of(df):
        undone = F.when(F.col("invalidated_at") <= ts, F.col("invalidated_at"))
        return df.where(F.col("created_at") <= ts).withColumn("invalidated_at", undone)

    return t.with_table("work_items", as_of(t.work_items)).with_table("worksites", as_of(t.worksites))


def _files(folder) -> set[str]:
    return {str(p.relative_to(folder)) for p in (folder / "rows").rglob("*.parquet")}


@pytest.mark.parametrize("delivered", [True, False])
def test_refresh_equals_rebuild(spark, data_root, tmp_path, delivered):
    t = Tables(spark, os.path.join(data_root, "sf0.001"))
    scope = Scope()
    as_of = jobs._latest_change(t, scope)
    earlier = as_of - dt.timedelta(days=30)
    then = _tables_as_of(t, earlier)
    if delivered:  # a view from elsewhere, with all changes in the look-back
        snapshots.build_snapshots(then, scope, earlier).write.parquet(str(tmp_path / "old"))
        store = SnapshotStore(spark, str(tmp_path / "store"), spark.read.parquet(str(tmp_path / "old")))
        hours = 24 * 30
    else:  # the store knows since when it must look
        store, hours = SnapshotStore(spark, str(tmp_path / "store")), 12
        refresh.rebuild_snapshots(then, store, scope, earlier)
    old = store.read()
    before = old.count()
    assert refresh.refresh_snapshots(t, store, scope, as_of, hours)
    rebuilt = snapshots.build_snapshots(t, scope, as_of).drop("updated_at")
    assert rebuilt.count() > before == old.count()  # a reader of the old version isn't disturbed
    assert _same_multiset(store.read().drop("updated_at"), rebuilt)


def test_refresh_writes_changed_incidents_only(spark, data_root, tmp_path):
    t = Tables(spark, os.path.join(data_root, "sf0.001"))
    scope, as_of = Scope(), jobs._latest_change(t, Scope())
    store = SnapshotStore(spark, str(tmp_path), t.snapshots)
    refresh.rebuild_snapshots(t, store, scope, as_of)
    first, view = _files(tmp_path), store.read()
    assert refresh.refresh_snapshots(t, store, scope, as_of) == [] and store.version() == 1
    assert _same_multiset(view.where("incident_id not in (21, 22)"), t.snapshots.where("incident_id not in (21, 22)"))

    # Made up for the test: one case of incident 22 gets a new claimed item.
    case = t.worksites.where("incident_id = 22 and invalidated_at is null").orderBy("id").first()["id"]
    later = as_of + dt.timedelta(hours=20)
    item = spark.createDataFrame([(-1, case, 22, "trees", "open_assigned", 5, 6, later, None)], SCHEMAS["work_items"])
    changed = t.with_table("work_items", t.work_items.unionByName(item))
    assert refresh.refresh_snapshots(changed, store, scope, later) == [22]
    new = _files(tmp_path) - first
    assert first < _files(tmp_path) and new and all("incident_id=22" in f for f in new)
    assert _same_multiset(store.read([21, 22]).drop("updated_at"),
                          snapshots.build_snapshots(changed, scope, later).drop("updated_at"))
    assert refresh.refresh_snapshots(changed, store, scope, later + dt.timedelta(days=1)) == []


def test_a_rebuild_leaves_other_incidents_alone_also_after_a_stop(spark, data_root, tmp_path):
    t = Tables(spark, os.path.join(data_root, "sf0.001"))
    as_of = jobs._latest_change(t, Scope())
    store = SnapshotStore(spark, str(tmp_path))
    refresh.rebuild_snapshots(t, store, Scope(), as_of)
    parts, first = store.parts(), _files(tmp_path)
    view = store.read()
    # A stopped run leaves rows without a version, and perhaps a version that was never published.
    (tmp_path / "rows" / "write=stopped" / "incident_id=21").mkdir(parents=True)
    (tmp_path / "rows" / "write=stopped" / "incident_id=21" / "part-0.parquet").write_bytes(b"not parquet")
    (tmp_path / "versions" / "000000002.staged-stopped").mkdir()
    for _ in range(2):
        refresh.rebuild_snapshots(t, store, Scope(incident_ids=(21,)), as_of)
        assert store.parts()[22] == parts[22] and store.parts()[21] != parts[21]
        assert _same_multiset(store.read(), view)
    assert all("incident_id=21" in f for f in _files(tmp_path) - first)


def test_two_writers_cannot_publish_the_same_version(spark, tmp_path):
    store = SnapshotStore(spark, str(tmp_path))
    part = Part(1, None, None, dt.datetime(2024, 1, 1))
    store._publish(1, [part])
    with pytest.raises(Exception, match="AlreadyExists"):
        store._publish(1, [])
    assert store.parts() == {1: part} and store.read().count() == 0


def test_a_sharing_catalog_persists_shared_items_until_released(spark, data_root):
    from reliefspark.plans.common import period_items
    plain = Tables(spark, os.path.join(data_root, "sf0.001"))
    assert not period_items(plain, Scope()).is_cached
    t = plain.sharing()
    items = period_items(t, Scope())
    assert items.is_cached and period_items(t, Scope()) is items
    assert items.count() == period_items(plain, Scope()).count()
    t.release_shared()
    assert not items.is_cached


def test_a_full_run_gives_the_same_outputs_one_or_four_reports_at_a_time(spark, data_root, tmp_path):
    from reliefspark.plans.run import run_reports

    def outputs(parallelism: int, folder: str):
        manifest = run_reports(Tables(spark, os.path.join(data_root, "sf0.001")), Scope(), str(tmp_path / folder),
                               on_stale="warn", parallelism=parallelism)
        return sorted((r["name"], r["rows"], r["columns"], r["error"]) for r in manifest.collect())

    one, four = outputs(1, "one"), outputs(4, "four")
    assert one == four
    assert len(one) > 40 and not [r for r in one if r[3]]
    assert not [k for k in spark.sparkContext._jsc.getPersistentRDDs().keys()]


def test_checkpoint_folder_is_read_from_the_session(spark):
    from reliefspark.session import checkpoint_dir
    current = checkpoint_dir(spark)
    assert checkpoint_dir(spark) == current
    assert spark.conf.get("spark.checkpoint.dir") == current
    assert spark.sparkContext.getCheckpointDir()
