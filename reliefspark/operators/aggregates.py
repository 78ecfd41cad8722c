"""Aggregations shared by the stat sheets and captions: ordered string
lists, percentages of a total, activity spans and summed durations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def ordered_list(df: DataFrame, by: Sequence[str], order: Sequence[Column], text: Column, sep: str,
                 name: str) -> DataFrame:
    """Per ``by`` group, the ``text`` of its rows joined with ``sep`` in the
    given order (ties broken by the text). The list is built from the
    group's rows, so use it on aggregated rows (work types, states)."""
    return ordered_lists(df, by, order, {name: text}, sep)


def ordered_lists(df: DataFrame, by: Sequence[str], order: Sequence[Column], texts: dict[str, Column],
                  sep: str) -> DataFrame:
    """Several ordered lists over the same rows and order in one
    aggregation: one column per entry of ``texts`` (name to text)."""
    def joined(text: Column) -> Column:
        e = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)], text.alias("_t"))
        return F.array_join(F.transform(F.array_sort(F.collect_list(e)), lambda x: x["_t"]), sep)
    return df.groupBy(*by).agg(*[joined(text).alias(name) for name, text in texts.items()])


def share_of_total(counts: DataFrame, value: str, name: str = "pct") -> DataFrame:
    """Add each row's whole-number percentage of the column total (half away
    from zero). ``counts`` is already aggregated, so the total is a single
    broadcast row."""
    total = counts.agg(F.sum(value).alias("_total"))
    pct = F.when(F.col("_total") != 0, F.round(F.col(value).cast("decimal(38,6)") * 100 / F.col("_total"), 0)).cast("long")
    return counts.crossJoin(F.broadcast(total)).withColumn(name, pct).drop("_total")


def activity_span(df: DataFrame, key: str, ts: str, name: str = "days") -> DataFrame:
    """Per non-null ``key``: fractional days from its first to its last
    ``ts``."""
    span = F.timestamp_diff("MICROSECOND", F.min(ts), F.max(ts)) / F.lit(float(MICROS_PER_DAY))
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(span.alias(name))


def total_duration(periods: DataFrame, start: str, end: str) -> DataFrame:
    """One row: the intervals' whole days (``days``) and leftover
    microseconds (``micros``), each summed separately, so the time part may
    exceed a day; overlapping intervals count twice. Nulls when there are no
    intervals."""
    span = F.timestamp_diff("MICROSECOND", F.col(start), F.col(end))
    return periods.agg(F.sum(F.floor(span / MICROS_PER_DAY)).alias("days"), F.sum(span % MICROS_PER_DAY).alias("micros"))
