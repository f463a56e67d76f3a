"""Row-level derivations of a raw listing row: flags, country, date, age and age group.

Each function returns a Column so the derivations stay inside whole-stage codegen and
can be applied to raw rows or to first rows of cases alike.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vigilframe.config import DEFAULT_SPEC, ReportSpec
from vigilframe.functions.text import strip

# A decimal number as text: sign, digits, optional fraction, optional exponent.
_DECIMAL_TEXT = r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?$"
_EIGHT_DIGITS = r"^[0-9]{8}$"


def serious_norm(serious: Column) -> Column:
    s = strip(serious)
    return (
        F.when(s == "serious", F.lit("serious"))
        .when(s == "not serious", F.lit("not_serious"))
        .otherwise(F.lit("unknown"))
    )


def expedited_norm(expedited: Column) -> Column:
    s = strip(expedited)
    return F.when(s.isin("yes", "no"), s).otherwise(F.lit("unknown"))


def resolved_country(occur: Column, reporter: Column) -> Column:
    """Occurrence country, else the reporter's country; values kept exactly."""
    return F.coalesce(occur, reporter)


def country_source(occur: Column) -> Column:
    return F.coalesce(occur, F.lit("fallback"))


def received_date(receivedate: Column) -> Column:
    """A stripped eight-digit YYYYMMDD text forming a real date (year 0001-9999), else null."""
    s = strip(receivedate)
    ok = s.rlike(_EIGHT_DIGITS) & (F.substring(s, 1, 4) != "0000")
    return F.when(ok, F.try_to_date(s, "yyyyMMdd"))


def bad_date_shape(receivedate: Column) -> Column:
    """True for a non-null received date that is not eight ASCII digits after stripping."""
    return receivedate.isNotNull() & ~strip(receivedate).rlike(_EIGHT_DIGITS)


def age_years(age: Column, unit: Column, spec: ReportSpec = DEFAULT_SPEC) -> Column:
    """Onset age in years: a decimal number times the unit's factor; null when unusable."""
    a_text = strip(age)
    a = F.when(a_text.rlike(_DECIMAL_TEXT), a_text.try_cast("double"))
    a = F.when(F.abs(a) < F.lit(float("inf")), a)
    u = F.lower(strip(unit))
    factor = None
    for name, value in spec.age_unit_factors.items():
        factor = (F.when(u == name, F.lit(value)) if factor is None
                  else factor.when(u == name, F.lit(value)))
    return a * factor


def age_bucket(years: Column, spec: ReportSpec = DEFAULT_SPEC) -> Column:
    expr = F.when(years.isNull(), F.lit("unknown"))
    for label, upper in spec.age_buckets:
        expr = expr.when(years < upper, F.lit(label)) if upper is not None else expr.otherwise(
            F.lit(label))
    return expr


def sex_label(sex: Column) -> Column:
    return F.coalesce(F.lower(sex), F.lit("unknown"))


def split_tokens(packed: Column) -> Column:
    """Split a comma-packed cell, strip every piece and drop empty pieces; null gives [].

    Stripping the cell and splitting on a comma with the white space around it gives the
    same pieces as splitting on commas and stripping each piece, with one regex per cell.
    """
    pieces = F.split(strip(F.coalesce(packed, F.lit(""))), r"(?U)\s*,\s*", -1)
    return F.filter(pieces, lambda p: p != "")


def raw_piece_count(packed: Column) -> Column:
    """Number of comma-separated pieces, empty ones included; a null cell is one piece."""
    return F.size(F.split(F.coalesce(packed, F.lit("")), ","))
