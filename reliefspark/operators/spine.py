"""Spines and dense grids: complete a sparse result over every date, integer
or key combination so charts get explicit zeros."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window


def date_spine(bounds: DataFrame, start: str, end: str, name: str = "creation_date") -> DataFrame:
    """One row per date from ``start`` to ``end`` (inclusive) of each bounds row.

    ``bounds`` is an aggregate (one row per key), so the spine grows with the
    calendar span, not with the facts.
    """
    others = [c for c in bounds.columns if c not in (start, end)]
    return bounds.where(F.col(start).isNotNull() & F.col(end).isNotNull() & (F.col(start) <= F.col(end))).select(
        *others, F.explode(F.sequence(F.col(start), F.col(end))).alias(name))


def int_spine(spark: SparkSession, first: int, last: int, name: str) -> DataFrame:
    """One row per integer from ``first`` to ``last``."""
    return spark.range(first, last + 1).select(F.col("id").cast("int").alias(name))


def fill_spine(spine: DataFrame, facts: DataFrame, keys: Sequence[str], defaults: dict[str, object]) -> DataFrame:
    """Left-join facts onto the spine and replace missing measures by defaults."""
    joined = spine.join(facts, list(keys), "left")
    return joined.select(*keys, *[F.coalesce(F.col(c), F.lit(v)).alias(c) for c, v in defaults.items()])


def dense_grid(left: DataFrame, right: DataFrame) -> DataFrame:
    """All combinations of two small distinct key sets (such as report dates
    and work types). Both inputs are already aggregated to distinct keys."""
    return left.crossJoin(right)


def running_total(df: DataFrame, order: str, cols: Sequence[str], keys: Sequence[str] = ()) -> DataFrame:
    """Cumulative sums of ``cols`` ordered by ``order`` within ``keys``.

    Run on aggregated rows (one per key and date); without keys the window
    has a single partition, which is fine for a chart-sized table.
    """
    w = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.select(*keys, order, *[F.sum(c).over(w).alias(c) for c in cols],
                     *[c for c in df.columns if c not in (*keys, order, *cols)])


def literal_column(spark: SparkSession, values: Sequence, name: str, dtype: str = "string") -> DataFrame:
    """A small DataFrame of the given literal values (scope parameters)."""
    return spark.createDataFrame([(v,) for v in values], f"{name} {dtype}")
