"""Checks of the delivered tables before a report run. Rows that break a rule are set aside for repair."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from reliefspark.functions.geometry import decode_polygons, point
from reliefspark.sources import Tables


def _known(keys: DataFrame, key: str, name: str, mark: str) -> DataFrame:
    """The distinct keys of a table as ``name``, with a column ``mark`` that is set."""
    return keys.where(F.col(key).isNotNull()).select(F.col(key).alias(name)).distinct().withColumn(mark, F.lit(True))


def _rules(t: Tables) -> dict[str, tuple[DataFrame, dict[str, Column]]]:
    """For each table its rows, with what the rules need joined to them, and for each rule whether a row breaks it."""
    types = _known(t.work_types, "key", "work_type_key", "_type")
    statuses = _known(t.work_statuses, "status", "status_key", "_status")
    incidents = _known(t.incidents, "id", "incident_id", "_incident")
    cases = t.worksites.select(F.col("id").alias("worksite_id"), F.col("created_at").alias("_case_at"), F.lit(True).alias("_case"))
    copy = F.row_number().over(Window.partitionBy("id").orderBy("created_at"))
    items = t.work_items.withColumn("_copy", copy).join(cases, "worksite_id", "left") \
        .join(types, "work_type_key", "left").join(statuses, "status_key", "left")
    locations = t.locations.withColumn("_poly", decode_polygons(F.col("poly"))).withColumn("_geom", decode_polygons(F.col("geom")))
    ids = F.broadcast(t.incidents.agg(F.collect_set("id").alias("_ids")))  # one row; incidents are few
    missing = {m: F.col(m).isNull() for m in ("_case", "_type", "_status", "_incident")}
    return {
        "work_items": (items, {
            "repeated_row": F.col("_copy") > 1, "unknown_case": missing["_case"], "unknown_work_type": missing["_type"],
            "unknown_status": missing["_status"], "before_case": F.col("created_at") < F.col("_case_at")}),
        "worksites": (t.worksites.join(incidents, "incident_id", "left").withColumn("_point", point("location")), {
            "unknown_incident": missing["_incident"], "no_location": F.col("_point.x").isNull()}),
        "snapshots": (t.snapshots.join(cases, "worksite_id", "left").join(types, "work_type_key", "left"), {
            "unknown_case": missing["_case"], "unknown_work_type": missing["_type"]}),
        "locations": (locations, {"no_polygon": F.col("_poly").isNull() & F.col("_geom").isNull()}),
        "calls_in": (t.calls_in.crossJoin(ids), {
            "no_incident": ~F.coalesce(F.arrays_overlap("incident_id", "_ids"), F.lit(False))}),
    }


def source_audit(t: Tables, quarantine: str) -> DataFrame:
    """One row per table and rule: rows checked and rows that fail.

    Each table is read once. That pass writes its failing rows, once per rule that they break, to
    ``<quarantine>/<table>/rule=<rule>`` and counts what it sees. The delivered tables stay as they are."""
    found = []
    for table, (rows, rules) in _rules(t).items():
        seen = Observation(f"{table}_{uuid.uuid4().hex[:8]}")
        broken = {rule: F.coalesce(fails, F.lit(False)) for rule, fails in rules.items()}
        counted = rows.select(*t[table].columns, F.array_compact(F.array(*[
            F.when(fails, F.lit(rule)) for rule, fails in broken.items()])).alias("_broken"))
        counted = counted.observe(seen, F.count(F.lit(1)).alias("rows"), *[
            F.count(F.when(F.array_contains("_broken", rule), 1)).alias(rule) for rule in broken])
        (counted.select(*t[table].columns, F.explode("_broken").alias("rule"))
         .write.mode("errorifexists").partitionBy("rule").parquet(f"{quarantine.rstrip('/')}/{table}"))
        n = seen.get
        found += [(table, rule, int(n.get("rows", 0)), int(n.get(rule, 0))) for rule in broken]
    return t.spark.createDataFrame(found, "table_name string, rule string, rows_checked long, rows_failing long")
