"""Stored summaries that answer any period without reading the base tables again.

Distinct customers and percentiles don't add up: ten days' counts are no count of ten days.
Sketches do. A day's customers are kept as a theta sketch, which can be merged, intersected
and subtracted; a lane's delays of a month as a quantile sketch. Both have a fixed largest
size however many rows go in, so a period of any length reads a few rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulkpi.functions import count_rows, count_when, is_delivery, minutes_between, month_of, year_of
from haulkpi.sources import Tables

#: 2**14 hashes in a customer sketch: a count is off by 0.8 % of the customers compared, two times in three.
CUSTOMER_SKETCH = 14
#: Size of the delay sketches: ranks are off by about 0.4 % at most; up to this many delays they are exact.
DELAY_SKETCH = 800


# -- customers --------------------------------------------------------------------------
def store_customer_days(t: Tables, path: str) -> DataFrame:
    """Store (day, loads, customers) for each load date, ``customers`` being a sketch; a rerun replaces it."""
    loads = t.loads.filter(F.col("load_date").isNotNull())
    days = loads.groupBy(F.to_date("load_date").alias("day")).agg(
        count_rows().alias("loads"), F.theta_sketch_agg("customer_id", CUSTOMER_SKETCH).alias("customers"))
    days.coalesce(1).write.mode("overwrite").parquet(path)
    return t.spark.read.parquet(path)


def _merged() -> list[Column]:
    return [F.sum("loads").alias("total_loads"), F.theta_union_agg("customers", CUSTOMER_SKETCH).alias("_now")]


def _compared() -> list[Column]:
    """Counts of a period's sketch ``_now`` and that of the one before, ``_before`` (null: nobody was active)."""
    before = lambda found: F.when(F.col("_before").isNull(), F.lit(0).cast("long")).otherwise(F.theta_sketch_estimate(found))
    return ["total_loads", F.theta_sketch_estimate("_now").alias("active_customers"),
            before(F.theta_intersection("_now", "_before")).alias("returning_customers"),
            before(F.theta_difference("_before", "_now")).alias("lost_customers")]


def customer_retention(days: DataFrame) -> DataFrame:
    """Active customers of each calendar quarter with loads, those who were active in the quarter before
    too, and those who were but no longer are: estimates from :func:`store_customer_days`."""
    quarters = days.groupBy(F.year("day").alias("year"), F.quarter("day").alias("quarter")).agg(*_merged())
    number = F.col("year") * 4 + F.col("quarter")
    before = quarters.select((number + 1).alias("_number"), F.col("_now").alias("_before"))
    return quarters.withColumn("_number", number).join(before, "_number", "left").select("year", "quarter", *_compared())


def customer_retention_between(days: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """The same for the days ``first`` to ``last``, compared with as many days just before them: one row,
    whose year and quarter are null."""
    start = first - (last - first) - dt.timedelta(days=1)
    now, before = F.col("day").between(first, last), F.col("day").between(start, first - dt.timedelta(days=1))
    one = days.filter(now | before).agg(
        F.coalesce(F.sum(F.when(now, F.col("loads"))), F.lit(0)).alias("total_loads"),
        F.theta_union_agg(F.when(now, F.col("customers")), CUSTOMER_SKETCH).alias("_now"),
        F.theta_union_agg(F.when(before, F.col("customers")), CUSTOMER_SKETCH).alias("_before"))
    return one.select(F.lit(None).cast("int").alias("year"), F.lit(None).cast("int").alias("quarter"), *_compared())


# -- lanes ------------------------------------------------------------------------------
def store_lane_months(t: Tables, path: str) -> DataFrame:
    """Store (route_id, year, month, deliveries, late_deliveries, delays) per lane and delivery month.

    ``delays`` is a sketch of the minutes between schedule and arrival. Deliveries without both times, and
    those of loads without a lane, are left out; repeated events count. A rerun replaces the table.
    """
    delay = minutes_between("scheduled_datetime", "actual_datetime")
    events = t.delivery_events.filter(is_delivery()).select("load_id", "actual_datetime", delay.alias("delay"))
    lanes = t.loads.filter(F.col("route_id").isNotNull()).select("load_id", "route_id")
    months = events.filter(F.col("delay").isNotNull()).join(lanes, "load_id").groupBy(
        "route_id", year_of("actual_datetime").alias("year"), month_of("actual_datetime").alias("month")).agg(
        count_rows().alias("deliveries"), count_when(F.col("delay") > 0).alias("late_deliveries"),
        F.kll_sketch_agg_double("delay", DELAY_SKETCH).alias("delays"))
    months.write.mode("overwrite").parquet(path)
    return t.spark.read.parquet(path)


def lane_delays(months: DataFrame, *period: Column) -> DataFrame:
    """Deliveries and the median and 90th percentile delay per lane and ``period`` (of year and month)."""
    merged = months.groupBy("route_id", *period).agg(
        F.sum("deliveries").alias("deliveries"), F.sum("late_deliveries").alias("late_deliveries"),
        F.kll_merge_agg_double("delays", DELAY_SKETCH).alias("_delays"))
    return merged.select("*", *[F.kll_sketch_get_quantile_double("_delays", F.lit(q)).alias(name)
                                for name, q in (("p50_delay", 0.5), ("p90_delay", 0.9))]).drop("_delays")


def lane_delay_trend(months: DataFrame) -> DataFrame:
    """:func:`lane_delays` per calendar quarter."""
    return lane_delays(months, F.col("year"), F.ceil(F.col("month") / 3).cast("int").alias("quarter"))
