"""Canonical display strings of statistics.

These strings are what evidence rows publish and what the numeric grounding audit
compares narrative text against, so their format is fixed: counts with thousands commas,
percentages with one decimal rounded half-even from the exact binary value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def fmt_count(n: Column) -> Column:
    """1024 -> '1,024'."""
    return F.format_number(n.cast("bigint"), 0)


def pct_value(part: Column, whole: Column) -> Column:
    """100 * part / whole as a double; 0.0 when whole is 0."""
    return F.coalesce(F.try_divide(F.lit(100.0) * part.cast("double"), whole.cast("double")),
                      F.lit(0.0))


def fmt_pct(p: Column) -> Column:
    """6.25 -> '6.2%' (format_number rounds the exact binary value half-even)."""
    return F.concat(F.regexp_replace(F.format_number(p, 1), ",", ""), F.lit("%"))


def fmt_signed(d: Column) -> Column:
    """Delta with an explicit sign and no grouping: 3 -> '+3', 0 -> '+0', -2 -> '-2'."""
    return F.concat(F.when(d >= 0, F.lit("+")).otherwise(F.lit("-")),
                    F.abs(d).cast("string"))


def fmt_groups(items: Column) -> Column:
    """array<struct<label, n>> -> 'a: 1,024, b: 3', sorted by label in code-point order."""
    ordered = F.array_sort(items)
    return F.array_join(
        F.transform(ordered, lambda x: F.concat(x["label"], F.lit(": "), fmt_count(x["n"]))),
        ", ")


def fmt_ranked_pairs(items: Column) -> Column:
    """array<struct<rank, term, n>> -> 'term (81), term (60)' in rank order."""
    ordered = F.array_sort(items)
    return F.array_join(
        F.transform(ordered, lambda x: F.concat(x["term"], F.lit(" ("), fmt_count(x["n"]),
                                                F.lit(")"))),
        ", ")


def fmt_months(items: Column) -> Column:
    """array<struct<month, n, delta>> -> '2025-01: 75 (+54), ...'; none -> 'no dated cases'."""
    ordered = F.array_sort(items)
    text = F.array_join(
        F.transform(ordered, lambda x: F.concat(x["month"], F.lit(": "), fmt_count(x["n"]),
                                                F.lit(" ("), fmt_signed(x["delta"]),
                                                F.lit(")"))),
        ", ")
    return F.when(F.coalesce(F.size(items), F.lit(0)) > 0, text).otherwise(
        F.lit("no dated cases"))


def iso_date_or_unknown(d: Column) -> Column:
    return F.coalesce(F.date_format(d, "yyyy-MM-dd"), F.lit("unknown"))
