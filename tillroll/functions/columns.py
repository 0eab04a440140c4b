"""Column expressions with the numeric and calendar semantics the analyses rely on.

* Money stays ``decimal`` end to end.  ``unit_price * quantity`` is exact (``decimal(23,2)``),
  sums are exact, and rounding is half away from zero (Spark's ``round`` on decimals).
* Ratios of money are divided as wide decimals so that rounding the quotient to 0-2 places is
  exact; a zero or null divisor gives null instead of failing the job.
* Integer means and ratios truncate toward zero, as integer division does.
* Day and month names are the full English names; the hour comes from an ``HH:mm:ss`` string.
* Parameters that name a store, product line or category match ignoring case and trailing
  spaces; grouping and join keys stay exact.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Dividends are widened to this type before a decimal division so the quotient keeps 16 places.
RATIO_DIVIDEND = T.DecimalType(24, 2)


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def line_amount(price: str | Column = "unit_price", quantity: str | Column = "quantity") -> Column:
    """Exact ``price * quantity``; null when either side is null."""
    return col(price) * col(quantity)


def money(c: str | Column, places: int = 2) -> Column:
    """Round an exact decimal half away from zero and report it as a double."""
    return F.round(col(c), places).cast("double")


def exact_ratio(num: str | Column, den: str | Column, places: int) -> Column:
    """``num / den`` rounded half away from zero to ``places``; null for a zero or null divisor."""
    return F.round(F.try_divide(col(num).cast(RATIO_DIVIDEND), col(den)), places)


def ratio(num: str | Column, den: str | Column, places: int) -> Column:
    """:func:`exact_ratio` reported as a double."""
    return exact_ratio(num, den, places).cast("double")


def unrounded_ratio(num: str | Column, den: str | Column) -> Column:
    """Fractional ``num / den`` as a double; null for a zero or null divisor."""
    return F.try_divide(col(num).cast(RATIO_DIVIDEND), col(den)).cast("double")


def int_div(num: str | Column, den: str | Column) -> Column:
    """Integer division truncating toward zero (-7 over 2 is -3); null for a zero divisor."""
    return F.call_function("div", col(num).cast("long"), F.nullif(col(den).cast("long"), F.lit(0)))


def month_number(c: str | Column = "date") -> Column:
    """Calendar month 1-12; the same month of different years is the same value."""
    return F.month(col(c)).cast("long")


def month_start(c: str | Column = "date") -> Column:
    """First day of the calendar month, keeping years apart."""
    return F.trunc(col(c), "month")


def weekday_name(c: str | Column = "date") -> Column:
    """Full English day name, e.g. ``Friday``."""
    return F.date_format(col(c), "EEEE")



def hour_of(c: str | Column = "time") -> Column:
    """Hour 0-23 of a zero-padded ``HH:mm:ss`` string; null when it is not a number."""
    return F.substring(col(c), 1, 2).try_cast("long")



def matches_text(c: str | Column, value: str) -> Column:
    """Equality ignoring case and trailing spaces; null never matches."""
    return F.lower(F.rtrim(col(c))) == F.lit(value.rstrip(" ").lower())


def contains_text(c: str | Column, value: str) -> Column:
    """Substring test ignoring case; null never matches."""
    return F.coalesce(F.lower(col(c)).contains(value.lower()), F.lit(False))
