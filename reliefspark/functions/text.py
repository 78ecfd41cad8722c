"""Text formatting for stat sheets and captions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def money_short(amount: Column, thousands_precision: int = 1) -> Column:
    """``$54.9M`` from 54,879,003, ``$121.4k`` from 121,401, ``$912`` from 912
    (half away from zero; null stays null)."""
    a = amount.cast("decimal(38,6)")
    millions = F.concat(F.lit("$"), F.round(a / F.lit(1_000_000), 1).cast("string"), F.lit("M"))
    thousands = F.concat(F.lit("$"), F.round(a / F.lit(1_000), thousands_precision).cast("string"), F.lit("k"))
    dollars = F.concat(F.lit("$"), F.format_number(F.round(a, 0), 0))
    return F.when(a >= 1_000_000, millions).when(a >= 1_000, thousands).otherwise(dollars)


def money_short_sub_thousand(amount: Column) -> Column:
    """Title-caption money: like ``money_short`` but amounts under 1,000 print
    in thousands too (912 -> ``$0.9k``)."""
    a = amount.cast("decimal(38,6)")
    millions = F.concat(F.lit("$"), F.round(a / F.lit(1_000_000), 1).cast("string"), F.lit("M"))
    thousands = F.concat(F.lit("$"), F.round(a / F.lit(1_000), 1).cast("string"), F.lit("k"))
    return F.when(a >= 1_000_000, millions).otherwise(thousands)


def thousands(n: Column) -> Column:
    """Whole number with thousands separators, rounded half away from zero."""
    return F.format_number(F.round(n.cast("decimal(38,6)"), 0), 0)


def ordinal(n: Column) -> Column:
    """``1st``, ``2nd``, ``3rd``, ``4th``; 11-13 (mod 100) take ``th``."""
    s = n.cast("string")
    return (F.when((n % 100).between(11, 13), F.concat(s, F.lit("th")))
            .when(n % 10 == 1, F.concat(s, F.lit("st")))
            .when(n % 10 == 2, F.concat(s, F.lit("nd")))
            .when(n % 10 == 3, F.concat(s, F.lit("rd")))
            .otherwise(F.concat(s, F.lit("th"))))


def lookup(mapping: dict[str, str], key: Column, default: Column | None = None) -> Column:
    """Literal label lookup; unknown keys give ``default`` (null if None)."""
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    found = F.try_element_at(F.create_map(*pairs), key)
    return found if default is None else F.coalesce(found, default)


# Spelled-out numbers used in captions.
NUMBER_WORDS = {"1": "one", "2": "two", "3": "three", "4": "four", "5": "five"}


def number_word(n: Column) -> Column:
    return lookup(NUMBER_WORDS, n.cast("string"), n.cast("string"))


def key_title(key: Column) -> Column:
    """``muck_out`` -> ``Muck Out``."""
    return F.initcap(F.replace(key, F.lit("_"), F.lit(" ")))


def one_decimal(x: Column) -> Column:
    """One decimal place, dropping a trailing ``.0`` (2.0 -> ``2``)."""
    return F.regexp_replace(F.round(x.cast("decimal(38,6)"), 1).cast("string"), r"\.0$", "")
