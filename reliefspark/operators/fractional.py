"""Value-weighted case accounting.

A case is split among closed, open-claimed and open-unclaimed in proportion
to the dollar value of its work, so a case whose $300 debris job is half done
and whose $100 tree job is untouched counts as 0.375 closed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _ratio(num: Column, den: Column) -> Column:
    """num / den as a double; null when den is zero or null."""
    d = den.cast("double")
    return F.when(d != 0, num.cast("double") / d)


def case_amounts(rows: DataFrame, keys: Sequence[str], value: str = "work_type_value",
                 completion: str = "percent_closed_hash", claimed: Column | None = None) -> DataFrame:
    """Per case (``keys`` include the case id): total, closed, open-claimed and
    open-unclaimed dollar amounts, and each as a share of the total.

    Amounts stay exact decimals; shares are doubles. A null value or
    completion adds nothing; a zero or null total gives null shares.
    """
    v = F.col(value)
    c = F.col(completion)
    is_claimed = F.col("wwwtsp_claimed_by").isNotNull() if claimed is None else claimed
    open_amt = v * (F.lit(1) - c)
    agg = rows.groupBy(*keys).agg(
        F.sum(v).alias("total_value"),
        F.sum(v * c).alias("closed_value"),
        F.sum(F.when(is_claimed, open_amt)).alias("open_claimed_value"),
        F.sum(F.when(~is_claimed, open_amt)).alias("open_unclaimed_value"),
    )
    return agg.select(
        *keys, "total_value", "closed_value", "open_claimed_value", "open_unclaimed_value",
        _ratio(F.col("closed_value"), F.col("total_value")).alias("closed_share"),
        _ratio(F.col("open_claimed_value"), F.col("total_value")).alias("open_claimed_share"),
        _ratio(F.col("open_unclaimed_value"), F.col("total_value")).alias("open_unclaimed_share"),
    )


def prorate(total: Column, part: Column, n: Column) -> Column:
    """total * part / n as a double, null when n is zero."""
    return _ratio(total.cast("double") * part.cast("double"), n)


def ratio(num: Column, den: Column) -> Column:
    return _ratio(num, den)
