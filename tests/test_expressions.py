"""Null, rounding and calendar rules of the shared expressions."""

from pyspark.sql import functions as F

from haulkpi.functions import (
    steady_sum, as_decimal2, full_name, late, month_boundaries, on_time, percent, ratio, rounded,
    year_boundaries,
)
from tests.helpers import d, ts


def one(spark, expr, schema="x double", rows=((None,),)):
    return spark.createDataFrame(list(rows), schema).select(expr.alias("v")).collect()


def test_rounding_is_half_away_from_zero(spark):
    df = spark.createDataFrame([(1.005,), (2.675,), (-1.005,), (0.125,), (21.8 / 8,)], "x double")
    got = [r.v for r in df.select(rounded("x").alias("v")).collect()]
    assert got == [1.01, 2.68, -1.01, 0.13, 2.73]


def test_summation_noise_does_not_move_the_rounding(spark):
    # 21.799999999999997 / 8 is 2.725 in exact decimal arithmetic
    df = spark.createDataFrame([(21.799999999999997,)], "x double")
    assert df.select(rounded(F.col("x") / 8).alias("v")).first().v == 2.73


def test_decimal_ratio_type_and_overflow(spark):
    df = spark.createDataFrame([(10.0, 3.0), (1e30, 1.0), (5.0, 0.0)], "a double, b double")
    rows = df.select(as_decimal2(ratio("a", "b")).alias("v")).collect()
    assert str(rows[0].v) == "3.33"
    assert rows[1].v is None and rows[2].v is None
    assert dict(df.select(as_decimal2(ratio("a", "b")).alias("v")).dtypes)["v"] == "decimal(18,2)"


def test_ratio_and_percent_null_on_zero_or_null_denominator(spark):
    df = spark.createDataFrame([(1.0, 0.0), (1.0, None), (None, 2.0), (1.0, 3.0)], "a double, b double")
    assert [r.v for r in df.select(ratio("a", "b").alias("v")).collect()] == [None, None, None, 1 / 3]
    assert [r.v for r in df.select(percent("a", "b").alias("v")).collect()] == [None, None, None, 33.33]


def test_year_boundaries_count_calendar_years(spark):
    df = spark.createDataFrame([(d("2023-12-31"), 2024), (d("2024-01-01"), 2024), (d("2025-06-01"), 2024)],
                               "a date, y int")
    assert [r.v for r in df.select(year_boundaries("a", "y").alias("v")).collect()] == [1, 0, -1]


def test_month_boundaries_count_calendar_months(spark):
    df = spark.createDataFrame([(d("2024-01-31"), 2024, 2), (d("2024-03-15"), 2024, 2), (None, 2024, 2)],
                               "h date, y int, m int")
    assert [r.v for r in df.select(month_boundaries("h", "y", "m").alias("v")).collect()] == [1, -1, None]


def test_full_name_reads_null_parts_as_empty(spark):
    df = spark.createDataFrame([("Ana", "Ruiz"), (None, "Ruiz"), ("Ana", None), (None, None)],
                               "f string, l string")
    got = [r.v for r in df.select(full_name("f", "l").alias("v")).collect()]
    assert got == ["Ana Ruiz", " Ruiz", "Ana ", " "]


def test_on_time_and_late_are_neither_with_a_missing_side(spark):
    df = spark.createDataFrame([(ts("2024-01-01 10:00"), ts("2024-01-01 10:00")),
                                (ts("2024-01-01 11:00"), ts("2024-01-01 10:00")),
                                (None, ts("2024-01-01 10:00")), (ts("2024-01-01 09:00"), None)],
                               "actual_datetime timestamp_ntz, scheduled_datetime timestamp_ntz")
    rows = df.select(on_time().alias("o"), late().alias("l")).collect()
    assert [(r.o, r.l) for r in rows] == [(True, False), (False, True), (None, None), (None, None)]


def test_a_steady_sum_does_not_follow_the_order_of_the_rows(spark):
    sums = lambda values: spark.createDataFrame([(v,) for v in values], "x double").coalesce(1).agg(steady_sum("x")).first()[0]
    assert sums([0.1, 0.2, 0.3]) == sums([0.3, 0.2, 0.1]) == 0.6
    assert sums([None, None]) is None and sums([1e300, 1.0]) == 1e300 and sums([float("inf"), 1.0]) == float("inf")
