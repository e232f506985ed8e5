"""The nightly job: find what changed in the base tables and bring the stored facts up to date.

Base tables carry no change log. Each night leaves a folder with a copy of them, a digest of
every day's rows and the sums behind the monthly facts. The next night compares digests first:
only days whose digests differ are compared row by row, and the rows that came or went are
added to the sums. A night's folder is never changed, so a job that was stopped starts again
from the night before, into a new folder.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulkpi.functions import month_of, year_of
from haulkpi.operators import materialize, union_all
from haulkpi.plans import executive, increments
from haulkpi.plans.materialize import DIMENSIONS, replace_months, stored_fact, write_facts
from haulkpi.sources import TABLE_SCHEMAS, Tables

#: The date a changed row is reported under; rows of the other compared tables have none.
REPORT_DATE = {"loads": "load_date", "trips": "dispatch_date", "delivery_events": "actual_datetime",
               "fuel_purchases": "purchase_date", "maintenance_records": "maintenance_date",
               "safety_incidents": "incident_date"}
COMPARED = (*REPORT_DATE, *DIMENSIONS)
#: Figures of the company's months that may be restated after they were published.
PUBLISHED = ("total_loads", "total_revenue", "total_deliveries", "on_time_deliveries", "total_fuel_cost",
             "total_maintenance_cost", "total_incidents", "total_claim_amount", "gross_profit")


def _day(name: str) -> Column:
    date = F.col(REPORT_DATE[name]) if name in REPORT_DATE else F.lit(None)
    return F.to_date(date)


def day_digests(t: Tables, names: Sequence[str] = COMPARED) -> DataFrame:
    """(table_name, day, rows, low, high): a digest of each day's rows that doesn't depend on their order.

    ``low`` and ``high`` add up the halves of every row's 64-bit hash. Repeats count, as they would not
    in an exclusive or. Hashes pass over nulls, so the places of a row's nulls are hashed with it.
    """
    def of(name: str) -> DataFrame:
        columns = [f.name for f in TABLE_SCHEMAS[name].fields]
        nulls = F.concat(*[F.isnull(c).cast("int").cast("string") for c in columns])
        rows = t[name].select(_day(name).alias("day"), F.xxhash64(*columns, nulls).alias("_hash"))
        return rows.select(F.lit(name).alias("table_name"), "day", F.expr("_hash & 4294967295").alias("_low"),
                           F.shiftrightunsigned("_hash", 32).alias("_high"))
    return union_all([of(name) for name in names]).groupBy("table_name", "day").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("_low").alias("low"), F.sum("_high").alias("high"))


def changed_days(before: DataFrame, after: DataFrame) -> dict[str, list[dt.date | None]]:
    """The days of each table whose digests differ: at most one for each day of the calendar."""
    both = after.withColumn("_n", F.lit(1)).unionByName(before.withColumn("_n", F.lit(-1)))
    differing = both.groupBy(*after.columns).agg(F.sum("_n").alias("_n")).filter("_n != 0")
    days: dict[str, list[dt.date | None]] = {}
    for row in differing.select("table_name", "day").distinct().collect():
        days.setdefault(row.table_name, []).append(row.day)
    return days


def on_days(rows: DataFrame, name: str, days: Sequence[dt.date | None]) -> DataFrame:
    """A table's rows of some days. Where it has dates, the scan skips what lies outside the first and last."""
    if name not in REPORT_DATE:
        return rows
    date, dated = F.col(REPORT_DATE[name]), sorted(d for d in days if d is not None)
    found = date.isNull() if None in days else F.lit(False)
    if dated:
        first, end = (F.lit(str(d)).cast("timestamp_ntz") for d in (dated[0], dated[-1] + dt.timedelta(days=1)))
        found = found | ((date >= first) & (date < end) & F.to_date(date).isin(dated))
    return rows.filter(found)


def changed_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    """Distinct rows that occur more or less often in ``after``, with the difference as ``_change``.

    Both copies are counted in one grouping by all columns, where nulls are equal.
    """
    both = after.withColumn("_n", F.lit(1)).unionByName(before.withColumn("_n", F.lit(-1)))
    return both.groupBy(*after.columns).agg(F.sum("_n").alias("_change")).filter(F.col("_change") != 0)


@dataclass(frozen=True)
class NightlyRefresh:
    """``changes``: added_rows and removed_rows per table and month. ``without_deliveries``: the
    (year, month) pairs of the refreshed company fact that have no on-time percentage.
    ``refreshed``: whether anything had to be rebuilt."""
    changes: DataFrame
    without_deliveries: list[tuple]
    refreshed: bool


def _count_changes(t: Tables, changed: Mapping[str, DataFrame]) -> DataFrame:
    def of(name: str, rows: DataFrame) -> DataFrame:
        return rows.select(F.lit(name).alias("table_name"), year_of(_day(name)).alias("year"),
                           month_of(_day(name)).alias("month"),
                           F.greatest("_change", F.lit(0)).alias("_added"),
                           F.greatest(-F.col("_change"), F.lit(0)).alias("_removed"))
    if not changed:
        return t.spark.createDataFrame(
            [], "table_name string, year int, month int, added_rows bigint, removed_rows bigint")
    return union_all([of(*item) for item in changed.items()]).groupBy("table_name", "year", "month").agg(
        F.sum("_added").alias("added_rows"), F.sum("_removed").alias("removed_rows"))


def _keep(t: Tables, night_dir: str) -> None:
    for name in COMPARED:
        t[name].write.mode("errorifexists").parquet(f"{night_dir}/{name}.parquet")
    day_digests(t).coalesce(1).write.mode("errorifexists").parquet(f"{night_dir}/_digests")


def first_night(t: Tables, facts_dir: str, night_dir: str) -> None:
    """Store the facts of ``t`` under ``facts_dir`` and, in the new folder ``night_dir``, what the next night needs."""
    night_dir = night_dir.rstrip("/")
    _keep(t, night_dir)
    increments.write_sums(increments.sums_of(t), f"{night_dir}/_sums")
    write_facts(t, facts_dir, increments.facts_from_sums(increments.read_sums(t.spark, f"{night_dir}/_sums"), t))


def nightly_refresh(last_dir: str, today: Tables, facts_dir: str, night_dir: str) -> NightlyRefresh:
    """Refresh the facts stored under ``facts_dir`` by the rows that changed since the night ``last_dir``.

    ``last_dir`` is the folder that :func:`first_night` or an earlier run left; this run leaves
    its own in the new folder ``night_dir`` (the tables in it can be read with ``Tables.parquet``).
    Months without a changed row are neither read nor written, and nothing is if the copies agree.
    A changed truck or driver rewrites its fact from the stored sums.
    """
    spark, last_dir, night_dir = today.spark, last_dir.rstrip("/"), night_dir.rstrip("/")
    before = Tables.parquet(spark, last_dir)
    _keep(today, night_dir)
    days = changed_days(*(spark.read.parquet(f"{d}/_digests") for d in (last_dir, night_dir)))
    changed = {name: materialize(changed_rows(on_days(before[name], name, some), on_days(today[name], name, some)))
               for name, some in days.items()}
    changes = materialize(_count_changes(today, changed))
    sums = increments.read_sums(spark, f"{last_dir}/_sums")
    touched = _update_sums(before, today, {n: rows for n, rows in changed.items() if n in REPORT_DATE}, sums)
    increments.write_sums(sums, f"{night_dir}/_sums")
    facts = increments.facts_from_sums(increments.read_sums(spark, f"{night_dir}/_sums"), today)
    if any(name in days for name in DIMENSIONS):
        write_facts(today, facts_dir, facts)
    elif touched:
        replace_months(spark, facts_dir, {name: df.filter(increments.in_months(touched)) for name, df in facts.items()}, touched)
    trend = stored_fact(today, facts_dir, "exec_monthly_trend")
    # at most one entry per calendar month
    missing = trend.filter(F.col("on_time_delivery_pct").isNull()).select("year", "month").collect()
    return NightlyRefresh(changes, sorted(map(tuple, missing), key=str), bool(days))


def _update_sums(before: Tables, today: Tables, changed: Mapping[str, DataFrame], sums: dict[str, DataFrame]) -> list[tuple]:
    """Add the changed rows to ``sums``, in place; return the (year, month) pairs they touch."""
    if not changed:
        return []
    change = {name: materialize(df) for name, df in increments.changed_sums(before, today, changed).items()}
    months = {tuple(r) for r in union_all([df.select("year", "month") for df in change.values()]).distinct().collect()}
    for name, df in change.items():
        sums[name] = increments.with_changes(sums[name], df, list(months), increments.KEYS[name])
    return sorted(months, key=str)


def restated_months(last_dir: str, night_dir: str, today: Tables) -> DataFrame:
    """Company figures of a month that differ between two nights: year, month, metric_name,
    published_value (of the night ``last_dir``), restated_value and change.

    A month that one night lacks has null there. Only stored sums are read, a row for each month.
    """
    def figures(folder: str, value: str) -> DataFrame:
        sums = increments.read_sums(today.spark, f"{folder.rstrip('/')}/_sums")["exec_monthly_trend"]
        trend = executive.exec_monthly_trend_from_measures(
            sums.select(*executive.MONTH, *executive.exec_measures(increments.StoredSums(sums.schema))))
        known = trend.dropna(subset=executive.MONTH).select(
            *executive.MONTH, *[F.col(c).cast("double").alias(c) for c in PUBLISHED])
        return known.unpivot(executive.MONTH, list(PUBLISHED), "metric_name", value)

    both = figures(last_dir, "published_value").join(
        figures(night_dir, "restated_value"), [*executive.MONTH, "metric_name"], "full")
    return both.filter(~F.col("published_value").eqNullSafe(F.col("restated_value"))).select(
        *executive.MONTH, "metric_name", "published_value", "restated_value",
        (F.col("restated_value") - F.col("published_value")).alias("change"))
