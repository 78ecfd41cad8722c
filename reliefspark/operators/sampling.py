"""Deterministic capped sampling per stratum."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window


def capped_sample(df: DataFrame, stratum: str | list[str], key: str, cap: int | None, seed: int = 42,
                  salt_buckets: int = 64) -> DataFrame:
    """At most ``cap`` rows per stratum (exactly min(cap, n)), every row with
    a null stratum column, each row at most once.

    Rows are ranked by a seeded hash of ``key``, so the draw is repeatable.
    A stratum may hold a large share of all rows, so the choice runs in two
    steps: the best ``cap`` rows of each (stratum, salt) bucket, then the
    best ``cap`` of those per stratum. No task holds more than
    ``salt_buckets * cap`` rows of one stratum.
    """
    if cap is None:
        return df
    strata = [stratum] if isinstance(stratum, str) else list(stratum)
    any_null = F.lit(False)
    for c in strata:
        any_null = any_null | F.col(c).isNull()
    h = F.xxhash64(F.lit(seed), F.col(key))
    ranked = df.withColumn("_h", h).withColumn("_salt", F.pmod(F.col("_h"), F.lit(salt_buckets)))
    nulls = ranked.where(any_null)
    keyed = ranked.where(~any_null)
    order = [F.col("_h"), F.col(key)]
    local = keyed.withColumn("_r", F.row_number().over(Window.partitionBy(*strata, "_salt").orderBy(*order))) \
        .where(F.col("_r") <= cap).drop("_r")
    chosen = local.withColumn("_r", F.row_number().over(Window.partitionBy(*strata).orderBy(*order))) \
        .where(F.col("_r") <= cap).drop("_r")
    return chosen.unionByName(nulls).drop("_h", "_salt")
