"""Session settings the reports rely on."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Settings every report assumes: UTC session clock (timestamps are zone-less
# UTC), adaptive execution for partition coalescing and skew splitting.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the reports need to an existing session."""
    for k, v in REQUIRED_CONF.items():
        spark.conf.set(k, v)
    return spark


def local_session(cores: int = 8, shuffle_partitions: int | None = None, app: str = "reliefspark") -> SparkSession:
    """A local session for development and tests (no web UI)."""
    builder = (SparkSession.builder.master(f"local[{cores}]").appName(app)
               .config("spark.ui.enabled", "false")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
               .config("spark.driver.memory", "8g")
               .config("spark.ui.showConsoleProgress", "false")
               # Checkpoint files of intermediates no longer referenced are
               # removed instead of piling up in the checkpoint folder.
               .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true"))
    for k, v in REQUIRED_CONF.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set to shared storage. Only when it is unset
    (local development) is a fresh local folder created and registered.
    """
    sc = spark.sparkContext
    current = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not current and sc.master.split("[")[0] != "local":
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    if not current:
        current = tempfile.mkdtemp(prefix="reliefspark-ckpt-")
        spark.conf.set("spark.checkpoint.dir", current)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(current)
    return current


def checkpointed(df):
    """``df`` computed once and stored in the shared checkpoint folder, with
    its lineage cut: later plans read the stored rows, and a lost executor
    does not send the computation back to its sources."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
