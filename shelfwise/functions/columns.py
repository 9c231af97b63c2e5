"""Column builders shared by the reports.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Collation used wherever names compare equal ignoring case and accents.
CI_AI = "UNICODE_CI_AI"

# Working type for exact ratios: dividing two decimal(24,4) values keeps
# 14 decimal places, enough to round to 2 or 8 places without double
# rounding, while sums up to 10^20 still fit.
_RATIO_IN = T.DecimalType(24, 4)


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ci_ai(c: str | Column) -> Column:
    """The value under case- and accent-insensitive comparison."""
    return F.collate(col(c), CI_AI)


def units(c: str | Column = "sold_quantity") -> Column:
    """Quantities widened to 64 bits before any sum or product."""
    return col(c).cast(T.LongType())


def line_amount(qty: str | Column, rate: str | Column) -> Column:
    """quantity x rate, exact; NULL when either side is NULL."""
    return units(qty) * col(rate)


def exact_ratio(num: str | Column, den: str | Column, places: int) -> Column:
    """num / den rounded half away from zero to ``places``; NULL on a zero or NULL denominator."""
    q = F.try_divide(col(num).cast(_RATIO_IN), col(den).cast(_RATIO_IN))
    return F.round(q, places)


def percent_of(part: str | Column, whole: str | Column, places: int = 2) -> Column:
    """part x 100 / whole, exact, rounded half away from zero."""
    return exact_ratio(col(part) * F.lit(100), whole, places)


def percent_change(new: str | Column, old: str | Column, places: int = 2) -> Column:
    """(new - old) x 100 / old, exact, rounded; NULL when old is 0 or NULL."""
    return exact_ratio((col(new) - col(old)) * F.lit(100), old, places)


def in_units_of(amount: str | Column, unit: int, places: int = 2) -> Column:
    """amount / unit (e.g. millions), exact, rounded half away from zero."""
    return exact_ratio(amount, F.lit(unit), places)


def fiscal_year_of(date: str | Column) -> Column:
    """Fiscal year of a date: September to August, named for the year it ends in."""
    return F.year(F.add_months(col(date), 4))


def fiscal_quarter_of(date: str | Column) -> Column:
    """'Q1' (Sep-Nov) to 'Q4' (Jun-Aug) from the month of the date, whatever its day."""
    return F.concat(F.lit("Q"), F.quarter(F.add_months(col(date), 4)).cast("string"))


def year_month(date: str | Column) -> Column:
    """'yyyy-MM' of a date."""
    return F.date_format(col(date), "yyyy-MM")


def month_label(date: str | Column) -> Column:
    """English month name and calendar year, e.g. 'September (2019)'."""
    return F.date_format(col(date), "MMMM (yyyy)")


def month_start(date: str | Column) -> Column:
    """First day of the date's month."""
    return F.trunc(col(date), "month")


def is_hex_id(c: str | Column, max_len: int = 10) -> Column:
    """True for 1 to ``max_len`` characters, each a hexadecimal digit."""
    return col(c).rlike(f"^[0-9a-fA-F]{{1,{max_len}}}\\z")


def any_null(*cols: str | Column) -> Column:
    """True when at least one of the columns is NULL."""
    out = None
    for c in cols:
        t = col(c).isNull()
        out = t if out is None else (out | t)
    return out
