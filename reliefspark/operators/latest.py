"""Latest-version and first-appearance selection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window


def snapshot_recency(with_date: bool = True) -> list[Column]:
    """Newest-first ordering of snapshot versions: latest date, then latest
    ``created_at`` (a missing one counts as newest), then highest id."""
    order = [F.col("the_date").desc()] if with_date else []
    return order + [F.col("created_at").desc_nulls_first(), F.col("snapshot_id").desc()]


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column] | None = None) -> DataFrame:
    """Keep the first row per ``keys`` under ``order`` (newest snapshot by
    default).

    Planned as ``row_number() == 1``; Spark turns it into a group limit that
    already trims rows before the shuffle. Windows are keyed by case, so a
    hot incident spreads over many tasks.
    """
    w = Window.partitionBy(*keys).orderBy(*(order if order is not None else snapshot_recency()))
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def first_appearance(df: DataFrame, keys: Sequence[str], date_col: str = "the_date",
                     name: str = "creation_date") -> DataFrame:
    """Earliest date per key."""
    return df.groupBy(*keys).agg(F.min(date_col).alias(name))
