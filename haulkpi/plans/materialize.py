"""Stored monthly facts: full materialization and month-level refresh.

The fleet, driver and executive monthly facts are stored as parquet tables
partitioned by year and month. A full build rewrites them; a refresh
recomputes only the months touched by new, corrected or removed base rows and
replaces just those partitions (dynamic partition overwrite), which is safe to
rerun: the same months are recomputed from the same inputs and replaced again.
A month table beside the facts counts each fact's rows per month; a month
that lost all its rows is marked with zero there, and readers skip it.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulkpi.functions import is_delivery, month_of, year_of
from haulkpi.operators import materialize
from haulkpi.plans import drivers, executive, fleet
from haulkpi.sources import Tables

FACTS = {"fleet_monthly": fleet.fleet_monthly, "driver_monthly": drivers.driver_monthly,
         "exec_monthly_trend": executive.exec_monthly_trend}
FACT_NAMES = tuple(FACTS)
# Rows per (fact, year, month) of the stored facts; zero marks a month emptied by a refresh.
MONTHS_TABLE = "_months"
DIMENSIONS = ("trucks", "drivers")
# The folder of the base tables that the stored facts were built from.
SOURCE_TABLE = "_source"


def build_facts(t: Tables) -> dict[str, DataFrame]:
    """The three monthly facts over the full tables."""
    return {name: fact(t) for name, fact in FACTS.items()}


def _write_partitioned(df: DataFrame, path: str, mode: str) -> None:
    """Write by (year, month). Spark balances the tasks by size: a large month is split over
    several and small ones share one, so files follow the data and not tasks x months.
    ``mode`` 'overwrite' replaces the table; 'overwrite-dynamic' replaces only the
    partitions present in ``df``."""
    writer = df.hint("rebalance", "year", "month").write.mode("overwrite")
    if mode == "overwrite-dynamic":
        writer = writer.option("partitionOverwriteMode", "dynamic")
    else:
        writer = writer.option("partitionOverwriteMode", "static")
    writer.partitionBy("year", "month").parquet(path)


def _read_stored(spark: SparkSession, out_dir: str, name: str, schema) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{out_dir.rstrip('/')}/{name}")


def read_fact(spark: SparkSession, out_dir: str, name: str, schema) -> DataFrame:
    """A stored fact read back with its own schema (null partitions read as null).

    Only months the month table lists with rows for this fact are returned, so
    a month whose rows all went away in a refresh reads as empty even though
    its earlier partition files are still on disk.
    """
    stored = _read_stored(spark, out_dir, name, schema)
    try:
        months = spark.read.parquet(f"{out_dir.rstrip('/')}/{MONTHS_TABLE}")
    except AnalysisException:
        return stored
    live = months.filter((F.col("fact_name") == name) & (F.col("row_count") > 0)).select(
        F.col("year").alias("_y"), F.col("month").alias("_m"))
    cond = stored["year"].eqNullSafe(live["_y"]) & stored["month"].eqNullSafe(live["_m"])
    return stored.join(live, cond, "left_semi")


class OtherSource(ValueError):
    """Stored facts belong to other base tables than the ones asked for."""


def check_source(t: Tables, facts_dir: str) -> None:
    """Raise OtherSource unless the facts under ``facts_dir`` were built from the folder that ``t`` reads."""
    found = t.spark.read.parquet(f"{facts_dir.rstrip('/')}/{SOURCE_TABLE}").first()["source"]
    if found != t.source:
        raise OtherSource(f"{facts_dir} holds the facts of {found}, not of {t.source}")


def store_fact(t: Tables, facts_dir: str, name: str) -> DataFrame:
    """Store one of the three facts under the new folder ``facts_dir`` and return it as stored."""
    df = FACTS[name](t)
    _write_partitioned(df, f"{facts_dir.rstrip('/')}/{name}", "overwrite")
    return _read_stored(t.spark, facts_dir, name, df.schema)


def stored_fact(t: Tables, facts_dir: str, name: str) -> DataFrame:
    """One of the three facts as :func:`materialize_monthly_facts` left it under ``facts_dir``."""
    return read_fact(t.spark, facts_dir, name, FACTS[name](t).schema)


def _count_months(facts: Mapping[str, DataFrame]) -> DataFrame:
    """(fact_name, year, month, row_count) for each month present in each fact."""
    manifest = None
    for name in FACT_NAMES:
        counts = facts[name].groupBy("year", "month").agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("fact_name"), "year", "month", "row_count")
        manifest = counts if manifest is None else manifest.unionByName(counts)
    return manifest


def _write_months(counts: DataFrame, out_dir: str, mode: str) -> None:
    _write_partitioned(counts.select("fact_name", "row_count", "year", "month"),
                       f"{out_dir.rstrip('/')}/{MONTHS_TABLE}", mode)


def _stored_manifest(spark: SparkSession, out_dir: str, schemas: Mapping[str, object]) -> DataFrame:
    return _count_months({n: _read_stored(spark, out_dir, n, schemas[n]) for n in FACT_NAMES})


def write_facts(t: Tables, out_dir: str, facts: Mapping[str, DataFrame]) -> DataFrame:
    """Replace all three facts and the month table; return the month table's rows."""
    t.spark.createDataFrame([(t.source,)], "source string").coalesce(1).write.mode("overwrite").parquet(
        f"{out_dir.rstrip('/')}/{SOURCE_TABLE}")
    for name, df in facts.items():
        _write_partitioned(df, f"{out_dir.rstrip('/')}/{name}", "overwrite")
    _write_months(_stored_manifest(t.spark, out_dir, {n: df.schema for n, df in facts.items()}), out_dir,
                  "overwrite")
    return t.spark.read.parquet(f"{out_dir.rstrip('/')}/{MONTHS_TABLE}").select(
        "fact_name", "year", "month", "row_count")


def materialize_monthly_facts(t: Tables, out_dir: str) -> DataFrame:
    """Write the three facts partitioned by (year, month) under ``out_dir`` (a rerun
    replaces the tables) and return (fact_name, year, month, row_count) per partition.

    The same counts are stored as the month table ``_months`` beside the facts;
    a refresh keeps it current, with a zero for a month that lost all its rows.
    """
    return write_facts(t, out_dir, build_facts(t))


# -- refresh ----------------------------------------------------------------------------
def _months_of(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    out = None
    for c in cols:
        m = df.select(year_of(c).alias("year"), month_of(c).alias("month"))
        out = m if out is None else out.unionByName(m)
    return out


def affected_months(t: Tables, changed: Mapping[str, DataFrame]) -> tuple[list[tuple], bool]:
    """Months whose stored facts may change, from the changed rows of each base table.

    ``changed`` maps a table name to its added, corrected (old and new versions)
    or removed rows. Besides the date columns of those rows, a changed trip
    also moves the load month of its load and the delivery months of its
    load's events (the driver fact pairs trips with loads and deliveries), and
    a changed delivery event its delivery month. A change to a truck or driver
    row touches every month; the second value of the result says so.
    Returns the distinct (year, month) pairs, null included, and that flag.
    """
    from haulkpi.sources.schemas import DATE_COLUMNS
    if any(name in changed for name in DIMENSIONS):
        return [], True
    pieces = []
    for name, rows in changed.items():
        if name in DATE_COLUMNS:
            pieces.append(_months_of(rows, DATE_COLUMNS[name]))
    if "trips" in changed:
        load_ids = changed["trips"].select("load_id").distinct()
        pieces.append(_months_of(t.loads.join(load_ids, "load_id", "left_semi"), ["load_date"]))
        pieces.append(_months_of(t.delivery_events.filter(is_delivery()).join(load_ids, "load_id", "left_semi"),
                                 ["actual_datetime"]))
    if not pieces:
        return [], False
    months = pieces[0]
    for p in pieces[1:]:
        months = months.unionByName(p)
    # A bounded list: at most one entry per calendar month present in the changes.
    return [tuple(r) for r in months.distinct().collect()], False


def _month_ranges(months: list[tuple]) -> tuple[list[tuple[int, int]], bool]:
    """Consecutive calendar months merged into half-open month-index ranges, and
    whether the null month is among them."""
    idx = sorted({y * 12 + m - 1 for y, m in months if y is not None and m is not None})
    ranges, has_null = [], any(y is None or m is None for y, m in months)
    for i in idx:
        if ranges and ranges[-1][1] == i:
            ranges[-1] = (ranges[-1][0], i + 1)
        else:
            ranges.append((i, i + 1))
    return ranges, has_null


def _month_filter(col: str, months: list[tuple]):
    """Rows whose date falls in one of ``months``, as timestamp ranges the scan can use
    (row groups outside every range are skipped by their min/max statistics)."""
    def ts(i: int):
        return F.lit(f"{i // 12:04d}-{i % 12 + 1:02d}-01 00:00:00").cast("timestamp_ntz")
    ranges, has_null = _month_ranges(months)
    cond = F.col(col).isNull() if has_null else F.lit(False)
    for lo, hi in ranges:
        cond = cond | ((F.col(col) >= ts(lo)) & (F.col(col) < ts(hi)))
    return cond


def recompute_months(t: Tables, months: list[tuple]) -> dict[str, DataFrame]:
    """The rows of the three facts for ``months`` only, read from the current tables.

    Sources keyed by the month being rebuilt are filtered by date range. A load's
    trips may be dispatched in another month, so trips to pair with rebuilt loads
    and deliveries are picked by load before anything is grouped.
    """
    trips = t.trips.filter(_month_filter("dispatch_date", months))
    loads = t.loads.filter(_month_filter("load_date", months))
    events = t.delivery_events.filter(_month_filter("actual_datetime", months))
    fuel = t.fuel_purchases.filter(_month_filter("purchase_date", months))
    maint = t.maintenance_records.filter(_month_filter("maintenance_date", months))
    inc = t.safety_incidents.filter(_month_filter("incident_date", months))
    by_month = t.replace(trips=trips, loads=loads, delivery_events=events, fuel_purchases=fuel,
                         maintenance_records=maint, safety_incidents=inc)
    served = loads.select("load_id").union(events.select("load_id")).distinct()
    paired = t.replace(loads=loads, delivery_events=events, trips=t.trips.join(served, "load_id", "left_semi"))
    driver_parts = [drivers._trip_part(by_month), drivers._paired_part(paired),
                    drivers._incident_part(by_month)]
    return {"fleet_monthly": fleet.fleet_monthly(by_month),
            "driver_monthly": drivers.driver_monthly_from_parts(t, driver_parts),
            "exec_monthly_trend": executive.exec_monthly_trend(by_month)}


def replace_months(spark: SparkSession, out_dir: str, facts: Mapping[str, DataFrame], months: list[tuple]) -> None:
    """Put the rows of ``facts`` in place of the stored ones for ``months``; other months stay as they are."""
    # the rebuilt months are small: store them once, then write and count from the stored rows
    facts = {name: materialize(df) for name, df in facts.items()}
    for name, df in facts.items():
        _write_partitioned(df, f"{out_dir.rstrip('/')}/{name}", "overwrite-dynamic")
    zeros = spark.createDataFrame([(n, y, m, 0) for n in FACT_NAMES for y, m in months],
                                  "fact_name string, year int, month int, row_count bigint")
    counts = (_count_months(facts).unionByName(zeros)
              .groupBy("fact_name", "year", "month").agg(F.sum("row_count").alias("row_count")))
    _write_months(counts, out_dir, "overwrite-dynamic")


def refresh_months(t: Tables, out_dir: str, changed: Mapping[str, DataFrame],
                   extra_months: Iterable[tuple] = ()) -> DataFrame:
    """Replace the partitions of the stored facts for the months the changes touch.

    ``extra_months`` adds months found elsewhere (e.g. late rows routed by the
    streaming buckets). Untouched partitions are not rewritten. Returns the
    stored fleet fact after the refresh.
    """
    months, everything = affected_months(t, changed)
    months = sorted(set(months) | set(tuple(m) for m in extra_months),
                    key=lambda p: (p[0] is None, p[0] or 0, p[1] or 0))
    if everything:
        write_facts(t, out_dir, build_facts(t))
    elif months:
        replace_months(t.spark, out_dir, recompute_months(t, months), months)
    schema = fleet.fleet_monthly(t).schema
    stored = read_fact(t.spark, out_dir, "fleet_monthly", schema)
    return stored.select("truck_id", "year", "month", "total_trips", "total_fuel_cost",
                         "total_maintenance_cost", "incident_count")


def late_month_refresher(t: Tables, out_dir: str):
    """A function for the ``on_late`` argument of the bucket streams: it refreshes the facts
    stored under ``out_dir`` for a list of (year, month) pairs, from the current tables."""
    return lambda months: refresh_months(t, out_dir, {}, extra_months=months)
