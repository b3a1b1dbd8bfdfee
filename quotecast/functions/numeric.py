"""Numeric column expressions: rounding rules, presence checks, safe ratios."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_up(c: str | Column, scale: int = 2) -> Column:
    """Round on the decimal digits, ties away from zero (Spark ``round``)."""
    return F.round(col_(c), scale)


def round_half_even(c: str | Column, scale: int = 2) -> Column:
    """Round on the decimal digits, ties to the even digit (Spark ``bround``)."""
    return F.bround(col_(c), scale)


def is_present(c: str | Column) -> Column:
    """True when the value is neither null nor NaN (never null itself)."""
    c = col_(c)
    return F.coalesce(c.isNotNull() & ~F.isnan(c), F.lit(False))


def all_present(cols: list[str | Column]) -> Column:
    """True when every column is present."""
    out = F.lit(True)
    for c in cols:
        out = out & is_present(c)
    return out


def percent_change(close: str | Column, prev: str | Column) -> Column:
    """(close - prev) / prev * 100, unrounded; null when prev is 0 or null."""
    close, prev = col_(close), col_(prev)
    return F.try_divide(close - prev, prev) * F.lit(100.0)


def utc_date(ts: str | Column) -> Column:
    """Calendar date of a timestamp on the UTC clock, whatever the session zone."""
    micros_per_day = 86_400_000_000
    return F.date_from_unix_date(F.floor(F.unix_micros(col_(ts)) / F.lit(micros_per_day)).cast("int"))


def first_of_month(d: str | Column) -> Column:
    """First day of the calendar month of a date."""
    return F.trunc(col_(d), "month")


def dot(coefficients: str | Column, values: str | Column) -> Column:
    """Sum of element-wise products of two equally long double arrays."""
    products = F.zip_with(col_(coefficients), col_(values), lambda a, b: a * b)
    return F.aggregate(products, F.lit(0.0), lambda acc, v: acc + v)
