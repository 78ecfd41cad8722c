"""Row filters and key derivations shared by the reports."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from reliefspark.scope import INCIDENT_GROUPS


def live_snapshots(snapshots: DataFrame, incident_ids: Sequence[int]) -> DataFrame:
    """Snapshot rows of the target incidents inside the stored analysis window
    that have not been superseded."""
    return snapshots.where(
        F.col("incident_id").isin(list(incident_ids))
        & F.col("is_within_analysis")
        & F.col("invalidated_at").isNull())


def drop_work_types(df: DataFrame, excluded: Iterable[str], col: str = "work_type_key") -> DataFrame:
    """Drop rows whose work type is null or one of ``excluded`` (SQL ``NOT IN``
    semantics: a null key never survives)."""
    return df.where(F.col(col).isNotNull() & ~F.col(col).isin(list(excluded)))


def snapshot_state() -> Column:
    """Two-letter state of a snapshot row: the end of its county name, else of
    its city name."""
    return F.right(F.coalesce(F.col("home_local_division_name"), F.col("home_city_name")), F.lit(2))


def in_states(df: DataFrame, states: Sequence[str], state: Column | None = None) -> DataFrame:
    """Add ``state`` and keep rows whose state is listed."""
    wanted = [s.replace(" ", "") for s in states if s and s.replace(" ", "")]
    out = df.withColumn("state", snapshot_state() if state is None else state)
    return out.where(F.col("state").isin(wanted))


def calls_for_incidents(calls: DataFrame, incident_ids: Sequence[int], col: str = "incident_id") -> DataFrame:
    """Calls whose incident id array overlaps the targets; null or empty arrays
    match nothing."""
    targets = F.array(*[F.lit(int(i)) for i in incident_ids])
    return calls.where(F.coalesce(F.arrays_overlap(F.col(col), targets), F.lit(False)))


def incident_group(type_col: Column) -> Column:
    """Group name for a raw incident type (exact match), ``Unknown`` otherwise."""
    pairs = []
    for group, types in INCIDENT_GROUPS.items():
        for t in types:
            pairs += [F.lit(t), F.lit(group)]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), type_col), F.lit("Unknown"))


def group_of_type(incident_type: str | None) -> str | None:
    """Group name for a caller-supplied type (looked up in lower case); an
    unknown type passes through unchanged."""
    if incident_type is None:
        return None
    key = incident_type.lower()
    for group, types in INCIDENT_GROUPS.items():
        if key in types or incident_type == group:
            return group
    return incident_type


def earliest_target(incidents: DataFrame, incident_ids: Sequence[int]) -> DataFrame:
    """One row: the target incident with the earliest start (ties: lowest id),
    with its group."""
    t = incidents.where(F.col("id").isin(list(incident_ids)))
    first = t.agg(F.min_by(F.struct("id", "name", "short_name", "incident_type", "start_at", "timezone"),
                           F.struct("start_at", "id")).alias("t")).select("t.*")
    return first.where(F.col("id").isNotNull()).withColumn("incident_group", incident_group(F.col("incident_type")))


def target_group(incidents: DataFrame, incident_ids: Sequence[int], incident_type: str | None) -> DataFrame:
    """One row holding the incident group the history reports compare within
    and the earliest target's start."""
    first = earliest_target(incidents, incident_ids)
    group = group_of_type(incident_type)
    if group is not None:
        first = first.withColumn("incident_group", F.lit(group))
    return first.select(F.col("id").alias("target_id"), F.col("start_at").alias("target_start"),
                        "incident_group", F.col("short_name").alias("target_short_name"),
                        F.col("name").alias("target_name"), F.col("incident_type").alias("target_type"))


def peer_incidents(incidents: DataFrame, incident_ids: Sequence[int], incident_type: str | None = None,
                   up_to_target: bool = True) -> DataFrame:
    """Live incidents of the target's group, optionally only those starting no
    later than the earliest target."""
    grp = target_group(incidents, incident_ids, incident_type)
    inc = incidents.where(F.col("invalidated_at").isNull()).withColumn(
        "incident_group", incident_group(F.col("incident_type")))
    peers = inc.join(F.broadcast(grp), "incident_group")
    if up_to_target:
        peers = peers.where(F.col("start_at") <= F.col("target_start"))
    return peers.drop("target_start")


def svi_bin(svi: Column) -> tuple[Column, Column]:
    """Decile index floor(svi * 10) and its label such as ``0.4 - 0.5``."""
    b = F.floor(svi * 10).cast("int")
    label = F.format_string("%.1f - %.1f", b / F.lit(10.0), (b + 1) / F.lit(10.0))
    return b, label


def local_date(ts: Column, tz: Column) -> Column:
    """Calendar date of a zone-less UTC timestamp in the given zone."""
    return F.to_date(F.convert_timezone(F.lit("UTC"), tz, ts))


def first_rows(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """First row per key under ``order`` (row_number == 1)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")
