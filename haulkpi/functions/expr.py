"""Column expressions with the null and rounding rules of the reports.

Everything here is a built-in Spark expression, so it stays inside whole-stage
code generation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The event type that marks a completed stop; compared exactly (case and blanks matter).
DELIVERY = "Delivery"


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# -- aggregates --------------------------------------------------------------
def count_rows() -> Column:
    """COUNT(*): every row, nulls included."""
    return F.count(F.lit(1))


def count_when(cond: Column) -> Column:
    """Number of rows where ``cond`` is true; null counts as false; 0 on empty input."""
    return F.count_if(cond)


def sum_when(cond: Column) -> Column:
    """Conditional count that is null over no rows (the global scorecards use it)."""
    return F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0)))


def sum_zero(c) -> Column:
    """Sum with null values read as 0 (0 when every value of a group is null)."""
    return F.sum(F.coalesce(_c(c), F.lit(0.0)))


# -- arithmetic ----------------------------------------------------------------
def _exact(c) -> Column:
    """The double as DECIMAL(38,10): ten decimals absorb the noise that summing
    doubles leaves behind (21.8 summed as 21.799999999999997), so rounding sees
    the value exact decimal arithmetic would give."""
    return _c(c).try_cast("decimal(38,10)")


def steady_sum(c) -> Column:
    """Sum of doubles to ten decimals, the same in whatever order Spark adds the rows.

    Values too large for that, or not finite, leave the group with the plain sum.
    """
    exact = _exact(c)
    return F.coalesce(F.when(F.count(exact) == F.count(_c(c)), F.try_sum(exact).cast("double")), F.sum(_c(c)))


def rounded(c, scale: int = 2) -> Column:
    """Round half away from zero to ``scale`` decimals, returned as a double.

    A mean of 1.005 becomes 1.01 as a person would write it, also when the
    double holding it is 1.00499999999999989.
    """
    return F.round(_exact(c), scale).cast("double")


def ratio(num, den) -> Column:
    """``num / den``; null when the denominator is 0 or null (no ANSI error)."""
    return _c(num) / F.nullif(_c(den), F.lit(0))


def percent(num, den, scale: int | None = 2) -> Column:
    """``100 x num / den`` rounded to ``scale`` (None keeps it unrounded)."""
    value = (_c(num) * F.lit(100.0)) / F.nullif(_c(den), F.lit(0))
    return value if scale is None else rounded(value, scale)


def as_decimal2(c) -> Column:
    """Round to 2 decimals and type as DECIMAL(18,2); null if it does not fit."""
    return F.round(_exact(c), 2).try_cast("decimal(18,2)")


# -- calendar --------------------------------------------------------------------
def year_of(c) -> Column:
    return F.year(_c(c))


def month_of(c) -> Column:
    return F.month(_c(c))


def month_start(year, month) -> Column:
    """First day of the month; null when either part is null."""
    return F.make_date(_c(year), _c(month), F.lit(1))


def month_index(year, month) -> Column:
    """Months since year 0: consecutive calendar months differ by exactly 1."""
    return _c(year) * F.lit(12) + _c(month) - F.lit(1)


def year_boundaries(start, end_year) -> Column:
    """Calendar year boundaries crossed from ``start`` to a year (2023-12-31 -> 2024 is 1)."""
    return _c(end_year) - F.year(_c(start))


def month_boundaries(start, end_year, end_month) -> Column:
    """Calendar month boundaries crossed from ``start`` to (year, month); may be negative."""
    return ((_c(end_year) - F.year(_c(start))) * F.lit(12)
            + _c(end_month) - F.month(_c(start)))


def minutes_between(start, end) -> Column:
    """Exact minutes from ``start`` to ``end`` (negative when end is earlier)."""
    return F.timestamp_diff("MICROSECOND", _c(start), _c(end)) / F.lit(60_000_000.0)


# -- text ------------------------------------------------------------------------
def full_name(first, last) -> Column:
    """``first + ' ' + last`` with a null part read as empty text (never null)."""
    return F.concat(F.coalesce(_c(first), F.lit("")), F.lit(" "),
                    F.coalesce(_c(last), F.lit("")))


# -- delivery service --------------------------------------------------------------
def is_delivery(event_type="event_type") -> Column:
    return _c(event_type) == F.lit(DELIVERY)


def on_time(actual="actual_datetime", scheduled="scheduled_datetime") -> Column:
    """Arrived no later than scheduled; null (neither) when a side is missing."""
    return _c(actual) <= _c(scheduled)


def late(actual="actual_datetime", scheduled="scheduled_datetime") -> Column:
    return _c(actual) > _c(scheduled)


# -- keys ----------------------------------------------------------------------------
def blank_when_any_null(keys: Sequence[str], value: Column, blank) -> Column:
    """``value`` unless one of the key columns is null, then ``blank``.

    Month facts keep a row for a null entity or month but, as an equality join
    would, attach no measures to it.
    """
    any_null = None
    for k in keys:
        cond = F.col(k).isNull()
        any_null = cond if any_null is None else (any_null | cond)
    blank_col = blank if isinstance(blank, Column) else F.lit(blank)
    return F.when(any_null, blank_col).otherwise(value)
