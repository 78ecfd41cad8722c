"""Stat sheets: named values stacked into ordered (name, value) rows."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def stat_sheet(parts: Sequence[DataFrame], labels: Sequence[tuple[str, str]], by: Sequence[str] = ()) -> DataFrame:
    """Combine one-row (or one-row-per-key) aggregates into a sheet of
    ``(sort_order, stat_name, value)`` rows in the order of ``labels``
    (pairs of column and stat name). Values are text."""
    by = list(by)
    if by:
        wide = reduce(lambda a, b: a.join(b, by, "full"), parts)
    else:
        wide = reduce(lambda a, b: a.crossJoin(b), parts)
    rows = F.array(*[F.struct(F.lit(i + 1).alias("sort_order"), F.lit(name).alias("stat_name"),
                              F.col(col).cast("string").alias("value")) for i, (col, name) in enumerate(labels)])
    return wide.select(*by, F.inline(rows)).orderBy(*by, "sort_order")


def caption_sheet(rows: Sequence[tuple[str, F.Column]], by: Sequence[str] = (),
                  source: DataFrame | None = None) -> DataFrame:
    """``(sort_order, chart_title, insight)`` rows from (title, text column)
    pairs evaluated over ``source`` (one row, or one per key)."""
    arr = F.array(*[F.struct(F.lit(i + 1).alias("sort_order"), F.lit(title).alias("chart_title"),
                             text.alias("insight")) for i, (title, text) in enumerate(rows)])
    return source.select(*by, F.inline(arr)).orderBy(*by, "sort_order")
