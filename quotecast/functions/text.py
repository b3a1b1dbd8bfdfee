"""Text column expressions: Unicode trimming and the parsing of numbers,
percentages and dates as they appear on pages and in legacy logs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quotecast.functions.numeric import col_

# Unicode white space on both ends of a string: with the UNICODE_CHARACTER_CLASS
# flag, \s covers no-break and other Unicode spaces as well as tabs and newlines.
_EDGE_SPACE = r"(?U)^\s+|\s+$"

# A plain decimal number: optional sign, digits with an optional fraction.
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def trim_unicode(c: str | Column) -> Column:
    """Remove surrounding Unicode white space (plain ``trim`` removes spaces only)."""
    return F.regexp_replace(col_(c), _EDGE_SPACE, "")


def parse_decimal(c: str | Column) -> Column:
    """Read text as a decimal number; anything else gives null."""
    c = col_(c)
    return F.when(c.rlike(_DECIMAL), c.try_cast("double"))


def parse_grouped_number(c: str | Column) -> Column:
    """Remove every comma, then read as a decimal.

    Western (1,234.50), Indian (1,23,456.70) and ungrouped numbers all parse;
    'n/a', dashes and empty text give null.
    """
    return parse_decimal(F.regexp_replace(col_(c), ",", ""))


def parse_signed_percent(c: str | Column) -> Column:
    """Percent text such as '+0.43%', '-0.18%' or ' +1.42 %' as a number.

    Trims, removes spaces and one trailing '%', then reads a signed decimal.
    """
    cleaned = F.regexp_replace(trim_unicode(col_(c)), " ", "")
    cleaned = F.regexp_replace(cleaned, "%$", "")
    return parse_decimal(cleaned)


def parse_day_month_or_iso_date(c: str | Column) -> Column:
    """Read 'dd-MM-yyyy' or 'yyyy-MM-dd' after trimming surrounding space.

    The digit counts must match exactly and the date must exist; anything
    else is null.
    """
    t = trim_unicode(col_(c))
    dmy = F.when(t.rlike(r"^[0-9]{2}-[0-9]{2}-[0-9]{4}$"), F.try_to_date(t, "dd-MM-yyyy"))
    iso = F.when(t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(t, "yyyy-MM-dd"))
    return F.coalesce(dmy, iso)


def format_run_keys(d: str | Column, prefix: str = "prediction_") -> tuple[Column, Column]:
    """ISO text of a date and its run key, the prefix followed by yyyyMMdd."""
    d = col_(d)
    return F.date_format(d, "yyyy-MM-dd"), F.concat(F.lit(prefix), F.date_format(d, "yyyyMMdd"))
