"""Dimensions that remember what they used to say.

The operational tables hold only the latest state of a driver. Each new copy is compared with
the stored dimension: a row ends where the copy says something else or lacks the driver, and a
new one begins. A trip then finds what was true when it was dispatched.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulkpi.functions import count_rows, month_of, sum_zero, year_of
from haulkpi.operators import with_totals
from haulkpi.sources import Tables

UNKNOWN = "Unknown"


def unknown_row(copy: DataFrame, key: str, attributes: Sequence[str]) -> DataFrame:
    """A dimension with nothing but the row for unknown keys: null key, ``Unknown`` in text attributes."""
    text = [F.lit(UNKNOWN if copy.schema[c].dataType.simpleString() == "string" else None).cast(
        copy.schema[c].dataType).alias(c) for c in attributes]
    never = F.lit(None).cast("timestamp_ntz")
    return copy.sparkSession.range(1).select(F.lit(None).cast(copy.schema[key].dataType).alias(key), *text,
                                             never.alias("valid_from"), never.alias("valid_to"))


def with_copy(dimension: DataFrame, copy: DataFrame, since: dt.datetime, key: str, attributes: Sequence[str]) -> DataFrame:
    """``dimension`` after a copy of the table that is valid from ``since`` on.

    One row for each key and unbroken time with the same ``attributes``, from ``valid_from`` to just
    before ``valid_to`` (null: still true). Rows of the copy without a key are ignored; of several rows with one
    key, the one with the greatest attributes counts.
    """
    said = lambda prefix: F.struct(*[F.col(f"{prefix}{c}") for c in attributes])
    open_rows = F.col("valid_to").isNull() & F.col(key).isNotNull()
    new = copy.filter(F.col(key).isNotNull()).groupBy(key).agg(F.max(said("")).alias("_new"))
    old = dimension.filter(open_rows).select(key, said("").alias("_old"), "valid_from")
    at, never = F.lit(since).cast("timestamp_ntz"), F.lit(None).cast("timestamp_ntz")
    same = F.col("_old").eqNullSafe(F.col("_new"))
    row = lambda of, start, end: F.struct(F.col(of).alias("said"), start.alias("valid_from"), end.alias("valid_to"))
    rows = F.when(same, F.array(row("_old", F.col("valid_from"), never))).otherwise(F.filter(
        F.array(row("_old", F.col("valid_from"), at), row("_new", at, never)), lambda r: r["said"].isNotNull()))
    now = old.join(new, key, "full").select(key, F.explode(rows).alias("_row")).select(
        key, *[F.col(f"_row.said.{c}").alias(c) for c in attributes], "_row.valid_from", "_row.valid_to")
    return dimension.filter(~open_rows).unionByName(now)


def as_of(facts: DataFrame, date: str, dimension: DataFrame, key: str, attributes: Sequence[str]) -> DataFrame:
    """``facts`` with the ``attributes`` that their key had at ``date``; those of the unknown row where there are none.

    A key's rows of the dimension are few. They are put in one list, joined by the key alone and searched
    in place, so no fact is compared with other keys' rows or sorted, and a key with very many
    facts can be split over tasks.
    """
    stays = dimension.filter(F.col(key).isNotNull()).groupBy(key).agg(
        F.collect_list(F.struct("valid_from", "valid_to", *attributes)).alias("_stays"))
    then = F.filter("_stays", lambda s: (s["valid_from"] <= F.col(date)) & (
        s["valid_to"].isNull() | (F.col(date) < s["valid_to"])))
    unknown = dimension.filter(F.col(key).isNull()).select(F.struct(*attributes).alias("_unknown"))
    found = with_totals(facts.join(stays, key, "left").withColumn("_then", F.get(then, F.lit(0))), unknown)
    return found.select(*facts.columns, *[F.when(F.col("_then").isNull(), F.col(f"_unknown.{c}")).otherwise(
        F.col(f"_then.{c}")).alias(c) for c in attributes])


def store_driver_history(copies: Sequence[tuple[dt.datetime, DataFrame]], path: str) -> DataFrame:
    """Store the drivers' terminals over time from copies of the driver table, oldest first."""
    attributes = ["home_terminal"]
    dimension = unknown_row(copies[0][1], "driver_id", attributes)
    for since, copy in copies:
        dimension = with_copy(dimension, copy, since, "driver_id", attributes)
    dimension.write.mode("errorifexists").parquet(path)
    return copies[0][1].sparkSession.read.parquet(path)


def terminal_performance_monthly(t: Tables, drivers: DataFrame) -> DataFrame:
    """Trips, drivers and miles per home terminal and month of dispatch.

    ``drivers`` is the dimension of :func:`store_driver_history`. Every distinct trip counts once, for
    the terminal its driver belonged to at dispatch; those without one count for ``Unknown``.
    """
    trips = t.trips.distinct().select("driver_id", "dispatch_date", "actual_distance_miles")
    placed = as_of(trips, "dispatch_date", drivers, "driver_id", ["home_terminal"])
    return placed.groupBy("home_terminal", year_of("dispatch_date").alias("year"), month_of("dispatch_date").alias("month")).agg(
        count_rows().alias("total_trips"), F.count_distinct("driver_id").alias("active_drivers"),
        sum_zero("actual_distance_miles").alias("total_miles"))
