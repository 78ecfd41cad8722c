"""The snapshot view stored incident by incident, so that a part of it can be replaced.

``<root>/rows/write=<id>/incident_id=<n>`` holds the rows of one incident as one
write left them. ``<root>/versions/<number>`` names, for every stored incident, the write
that is valid. A replacement writes new files, then publishes a new version by a
rename that fails if another writer was faster. Readers use the newest version, so they see each
incident as it was before or after, and all incidents of one replacement change
together. Files of earlier writes stay where they are, for readers that still use them.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence
from dataclasses import astuple, dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reliefspark.sources.tables import SCHEMAS


@dataclass(frozen=True)
class Part:
    """Where an incident's rows lie (``write`` is None if it has none) and what they were built for."""

    incident_id: int
    write: str | None
    period_start: dt.date | None
    as_of: dt.datetime


PART_SCHEMA = "incident_id int, write string, period_start date, as_of timestamp_ntz"


class SnapshotStore:
    """Reads and replaces the stored view. Incidents that were never stored are read
    from ``base``, a view delivered from elsewhere, if one is given."""

    def __init__(self, spark: SparkSession, root: str, base: DataFrame | None = None):
        self.spark, self.root = spark, root.rstrip("/")
        self.columns = SCHEMAS["snapshots"].fieldNames()
        self.base = spark.createDataFrame([], SCHEMAS["snapshots"]) if base is None else base.select(*self.columns)

    def _path(self, *parts: str):
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path("/".join([self.root, *parts]))
        return path, path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def _names(self, *parts: str) -> list[str]:
        path, files = self._path(*parts)
        return [f.getPath().getName() for f in files.listStatus(path)] if files.exists(path) else []

    def version(self) -> int:
        """Number of the newest published version; 0 if there is none."""
        return max((int(name) for name in self._names("versions") if name.isdigit()), default=0)

    def parts(self) -> dict[int, Part]:
        """The valid part of every stored incident."""
        number = self.version()
        if not number:
            return {}
        rows = self.spark.read.schema(PART_SCHEMA).parquet(f"{self.root}/versions/{number:09d}").collect()
        return {r["incident_id"]: Part(**r.asDict()) for r in rows}

    def read(self, incident_ids: Sequence[int] | None = None) -> DataFrame:
        """The newest version of the view, or of some incidents. Later replacements don't change what it reads."""
        parts = {i: p for i, p in self.parts().items() if incident_ids is None or i in incident_ids}
        others = self.base.where(~F.col("incident_id").isin(list(parts))) if parts else self.base
        if incident_ids is not None:
            others = others.where(F.col("incident_id").isin(list(incident_ids)))
        paths = [f"{self.root}/rows/write={p.write}/incident_id={i}" for i, p in parts.items() if p.write]
        if not paths:
            return others
        stored = self.spark.read.schema(SCHEMAS["snapshots"]).option("basePath", f"{self.root}/rows").parquet(*paths)
        return others.unionByName(stored.select(*self.columns))

    def replace(self, rows: DataFrame | None, parts: Sequence[Part]) -> None:
        """Store ``rows`` as all rows of the incidents in ``parts`` with a null ``write``. Parts that
        name a write keep their files and only change what is noted about them."""
        number, known, filled, write = self.version() + 1, self.parts(), set(), uuid.uuid4().hex[:12]
        if rows is not None:
            # Rebalance keeps an incident's files few, and splits one that holds most rows over several tasks.
            (rows.select(*self.columns).hint("rebalance", "incident_id").write.mode("errorifexists")
             .partitionBy("incident_id").parquet(f"{self.root}/rows/write={write}"))
            filled = {int(n.partition("=")[2]) for n in self._names("rows", f"write={write}") if n.startswith("incident_id=")}
        known |= {p.incident_id: replace(p, write=p.write or (write if p.incident_id in filled else None)) for p in parts}
        self._publish(number, list(known.values()))

    def _publish(self, number: int, parts: list[Part]) -> None:
        staged = f"{number:09d}.staged-{uuid.uuid4().hex[:12]}"
        (self.spark.createDataFrame([astuple(p) for p in parts], PART_SCHEMA).coalesce(1)
         .write.mode("errorifexists").parquet(f"{self.root}/versions/{staged}"))
        jvm, sc = self.spark.sparkContext._jvm, self.spark.sparkContext
        source, _ = self._path("versions", staged)
        target, _ = self._path("versions", f"{number:09d}")
        options = sc._gateway.new_array(getattr(jvm.org.apache.hadoop.fs, "Options$Rename"), 0)  # no overwriting
        jvm.org.apache.hadoop.fs.FileContext.getFileContext(source.toUri(), sc._jsc.hadoopConfiguration()) \
            .rename(source, target, options)
