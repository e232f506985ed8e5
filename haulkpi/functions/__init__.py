"""Column expressions shared by the reports."""

from haulkpi.functions.expr import (
    count_rows, count_when, steady_sum, sum_when, sum_zero, rounded, ratio, percent, as_decimal2,
    year_of, month_of, month_start, month_index, year_boundaries, month_boundaries,
    full_name, is_delivery, on_time, late, minutes_between, blank_when_any_null,
)

__all__ = [
    "count_rows", "count_when", "steady_sum", "sum_when", "sum_zero", "rounded", "ratio", "percent",
    "as_decimal2", "year_of", "month_of", "month_start", "month_index",
    "year_boundaries", "month_boundaries", "full_name", "is_delivery", "on_time",
    "late", "minutes_between", "blank_when_any_null",
]
