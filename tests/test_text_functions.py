"""Text formatting of stat sheets and captions: money, thousands, ordinals,
one-decimal numbers and key titles, including rounding at .5 and the
boundaries between units."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from reliefspark.functions.text import (key_title, money_short, money_short_sub_thousand, number_word, one_decimal,
                                        ordinal, thousands)


def _apply(spark, values, fn, dtype="decimal(18,2)"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r["out"] for r in df.select("i", fn(F.col("v")).alias("out")).orderBy("i").collect()]


def test_money_short(spark):
    values = [Decimal(v) for v in ("54879003", "121401", "912", "999.5", "1000", "999950", "1000000", "0.49")] + [None]
    assert _apply(spark, values, money_short) == [
        "$54.9M", "$121.4k", "$912", "$1,000", "$1.0k", "$1000.0k", "$1.0M", "$0", None]


def test_money_short_sub_thousand_prints_small_amounts_in_thousands(spark):
    values = [Decimal(v) for v in ("912", "121401", "54879003", "50", "1050")]
    assert _apply(spark, values, money_short_sub_thousand) == ["$0.9k", "$121.4k", "$54.9M", "$0.1k", "$1.1k"]


def test_thousands_rounds_half_away_from_zero(spark):
    values = [Decimal(v) for v in ("8072", "999.5", "1234567.49", "0.5", "2.5")]
    assert _apply(spark, values, thousands) == ["8,072", "1,000", "1,234,567", "1", "3"]


@pytest.mark.parametrize("n,text", [(1, "1st"), (2, "2nd"), (3, "3rd"), (4, "4th"), (11, "11th"), (12, "12th"),
                                    (13, "13th"), (21, "21st"), (22, "22nd"), (111, "111th"), (112, "112th"),
                                    (101, "101st")])
def test_ordinal(spark, n, text):
    assert _apply(spark, [n], ordinal, "int") == [text]


def test_one_decimal_drops_trailing_zero(spark):
    values = [Decimal(v) for v in ("2", "2.25", "2.04", "0.05", "12.96")]
    assert _apply(spark, values, one_decimal, "decimal(10,4)") == ["2", "2.3", "2", "0.1", "13"]


def test_key_title_and_number_words(spark):
    assert _apply(spark, ["muck_out", "trees", "mold_remediation"], key_title, "string") == [
        "Muck Out", "Trees", "Mold Remediation"]
    assert _apply(spark, [1, 3, 5, 6], number_word, "int") == ["one", "three", "five", "6"]
