"""Declared schemas of the operational tables and a lazy table catalog.

Every table is read with its declared schema, so column types are fixed once
at the scan and Catalyst can prune columns and push filters into Parquet.
Tables the data set does not hold (outbound calls, hotline periods and the
like) come back as empty DataFrames of the declared schema, so reports that
union them still plan.
"""

from __future__ import annotations

import threading

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TS = T.TimestampNTZType()
MONEY = T.DecimalType(18, 2)
FRACTION = T.DecimalType(5, 4)


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


SCHEMAS: dict[str, T.StructType] = {
    "incidents": _schema(
        ("id", T.IntegerType()), ("name", T.StringType()), ("short_name", T.StringType()),
        ("incident_type", T.StringType()), ("start_at", TS), ("timezone", T.StringType()),
        ("invalidated_at", TS)),
    "work_types": _schema(("key", T.StringType()), ("commercial_value", MONEY)),
    "work_statuses": _schema(
        ("status", T.StringType()), ("primary_state", T.StringType()),
        ("completed_by_anybody", FRACTION)),
    "locations": _schema(
        ("id", T.LongType()), ("name", T.StringType()), ("type_id", T.LongType()),
        ("created_by", T.LongType()), ("poly", T.BinaryType()), ("geom", T.BinaryType())),
    "organizations": _schema(("id", T.LongType()), ("name", T.StringType()), ("type_t", T.StringType())),
    "deployments": _schema(
        ("id", T.LongType()), ("organization_id", T.LongType()), ("incident_id", T.IntegerType()),
        ("approved_at", TS), ("invalidated_at", TS)),
    "users": _schema(
        ("id", T.LongType()), ("first_name", T.StringType()), ("last_name", T.StringType()),
        ("email", T.StringType()), ("organization_id", T.LongType()),
        ("current_sign_in_ip", T.StringType()), ("is_deleted", T.BooleanType())),
    "worksites": _schema(
        ("id", T.LongType()), ("incident_id", T.IntegerType()), ("created_at", TS),
        ("invalidated_at", TS), ("reported_by", T.LongType()), ("county", T.StringType()),
        ("state", T.StringType()), ("svi", FRACTION), ("location", T.BinaryType())),
    "work_items": _schema(
        ("id", T.LongType()), ("worksite_id", T.LongType()), ("incident_id", T.IntegerType()),
        ("work_type_key", T.StringType()), ("status_key", T.StringType()),
        ("work_type_claimed_by", T.LongType()), ("work_type_created_by", T.LongType()),
        ("created_at", TS), ("invalidated_at", TS)),
    "snapshots": _schema(
        ("snapshot_id", T.LongType()), ("incident_id", T.IntegerType()), ("worksite_id", T.LongType()),
        ("work_type_key", T.StringType()), ("the_date", T.DateType()), ("created_at", TS),
        ("updated_at", TS), ("invalidated_at", TS), ("is_within_analysis", T.BooleanType()),
        ("work_type_value", MONEY), ("percent_closed_hash", FRACTION),
        ("wwwtsp_claimed_by", T.LongType()), ("ww_reported_by", T.LongType()),
        ("running_count_claimed_worksite", T.LongType()), ("home_local_division_name", T.StringType()),
        ("home_city_name", T.StringType()), ("home_postal_code_name", T.StringType())),
    "calls_in": _schema(
        ("id", T.LongType()), ("session_id", T.StringType()),
        ("incident_id", T.ArrayType(T.IntegerType())), ("dnis_id", T.LongType()),
        ("created_by", T.LongType()), ("created_at", TS)),
    "call_statuses": _schema(
        ("id", T.LongType()), ("inbound_id", T.LongType()), ("outbound_id", T.LongType()),
        ("created_by", T.LongType()), ("created_at", TS)),
    # Tables some deployments hold; absent ones read as empty.
    "calls_out": _schema(
        ("id", T.LongType()), ("incident_id", T.ArrayType(T.IntegerType())),
        ("created_by", T.LongType()), ("created_at", TS)),
    "hotline_periods": _schema(("incident_id", T.IntegerType()), ("start_at", TS), ("end_at", TS)),
    "org_groups": _schema(("id", T.LongType()), ("name", T.StringType())),
    "org_memberships": _schema(("organization_id", T.LongType()), ("group_id", T.LongType())),
    "user_locations": _schema(
        ("id", T.LongType()), ("user_id", T.LongType()), ("point", T.BinaryType()), ("created_at", TS)),
    "engagement": _schema(("incident_id", T.IntegerType()), ("the_date", T.DateType()), ("velocity", T.DoubleType())),
    "area_codes": _schema(("code", T.IntegerType()), ("location_name", T.StringType()), ("location_id", T.LongType())),
    "phone_numbers": _schema(("id", T.LongType()), ("dnis", T.LongType()), ("area_code", T.IntegerType())),
    "snapshots_all": _schema(
        ("incident_id", T.IntegerType()), ("worksite_id", T.LongType()),
        ("home_indigenous_region_name", T.StringType())),
}


#: Tables that a data set may lack; they then read as empty.
OPTIONAL = {"calls_out", "hotline_periods", "org_groups", "org_memberships", "user_locations", "engagement",
            "area_codes", "phone_numbers", "snapshots_all"}


def _exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists in the file system that Spark reads it from."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(place)


class Tables:
    """Lazy catalog of the operational tables stored as ``<root>/<name>.parquet``.

    Each table is read once per catalog with its declared schema. Pass
    ``overrides`` to substitute DataFrames (for tests or derived inputs).
    """

    def __init__(self, spark: SparkSession, root: str | None = None,
                 overrides: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root
        self._frames: dict[str, DataFrame] = dict(overrides or {})
        self._shared: dict[tuple, DataFrame] = {}
        self._persist_shared = False
        self._lock = threading.RLock()

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def has(self, name: str) -> bool:
        if name in self._frames:
            return True
        return self.root is not None and _exists(self.spark, self.path(name))

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            schema = SCHEMAS[name]
            if self.root is not None and (name not in OPTIONAL or _exists(self.spark, self.path(name))):
                df = self.spark.read.schema(schema).parquet(self.path(name))
            else:
                df = self.spark.createDataFrame([], schema)
            self._frames[name] = df
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        return self[name]

    def shared(self, key: tuple, build) -> DataFrame:
        """An intermediate that several reports over this catalog use,
        built by ``build()`` on first request and reused afterwards. In a
        catalog made by ``sharing()`` it is also persisted (memory, spilling
        to disk), so a run of many reports computes it once; lost blocks are
        recomputed from the plan."""
        with self._lock:
            if key not in self._shared:
                df = build()
                if self._persist_shared:
                    df = df.persist(StorageLevel.MEMORY_AND_DISK)
                self._shared[key] = df
            return self._shared[key]

    def sharing(self) -> "Tables":
        """A copy of this catalog whose shared intermediates are persisted
        until ``release_shared()``; for a run of many reports."""
        out = Tables(self.spark, self.root, self._frames)
        out._persist_shared = True
        return out

    def release_shared(self) -> None:
        """Unpersist the shared intermediates this catalog persisted."""
        with self._lock:
            if self._persist_shared:
                for df in self._shared.values():
                    df.unpersist()
            self._shared.clear()

    def with_table(self, name: str, df: DataFrame) -> "Tables":
        frames = dict(self._frames)
        frames[name] = df
        return Tables(self.spark, self.root, frames)
