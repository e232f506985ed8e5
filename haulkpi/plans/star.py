"""Star schema for the reporting layer: conformed dimensions, a date dimension and facts.

Facts are written partitioned by the year and month of their business date,
so month-sliced reports prune to the partitions they need. Fact rows are not
shuffled for the write: a month of a large fact table is written by every task
that read some of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from haulkpi.sources import Tables

# Business date columns that bound the calendar, by fact table.
CALENDAR_SOURCES = (
    ("loads", "load_date"), ("trips", "dispatch_date"), ("delivery_events", "scheduled_datetime"),
    ("delivery_events", "actual_datetime"), ("fuel_purchases", "purchase_date"),
    ("maintenance_records", "maintenance_date"), ("safety_incidents", "incident_date"),
)


def date_key(c) -> F.Column:
    """yyyymmdd as an integer."""
    col = F.col(c) if isinstance(c, str) else c
    return (F.year(col) * 10000 + F.month(col) * 100 + F.dayofmonth(col)).cast("int")


def date_dimension(t: Tables) -> DataFrame:
    """One row per day from the earliest to the latest business date in any fact table.

    The bounds are a one-row aggregate over partial min/max per table; the day
    rows are generated from that row, so the work is proportional to the
    number of days, not to the facts.
    """
    by_table: dict[str, list[str]] = {}
    for table, col in CALENDAR_SOURCES:
        by_table.setdefault(table, []).append(col)
    bounds = None
    for table, cols in by_table.items():
        # least/greatest skip nulls, so a table whose one date column is all null still counts
        b = t[table].agg(F.least(*[F.min(F.to_date(c)) for c in cols], F.lit(None).cast("date")).alias("_lo"),
                         F.greatest(*[F.max(F.to_date(c)) for c in cols], F.lit(None).cast("date")).alias("_hi"))
        bounds = b if bounds is None else bounds.unionByName(b)
    span = bounds.agg(F.min("_lo").alias("_lo"), F.max("_hi").alias("_hi")).filter(F.col("_lo").isNotNull())
    days = span.select(F.explode(F.sequence("_lo", "_hi", F.expr("INTERVAL 1 DAY"))).alias("calendar_date"))
    d = F.col("calendar_date")
    return days.select(
        "calendar_date", date_key(d).alias("date_key"), F.year(d).alias("year"),
        F.quarter(d).alias("quarter"), F.month(d).alias("month"), F.dayofmonth(d).alias("day_of_month"),
        (F.weekday(d) + 1).alias("day_of_week"), F.trunc(d, "month").alias("month_start_date"))


DATE_DIMENSION_SQL = """
WITH d AS (SELECT CAST(load_date AS DATE) AS x FROM loads UNION ALL SELECT CAST(dispatch_date AS DATE) FROM trips
  UNION ALL SELECT CAST(scheduled_datetime AS DATE) FROM delivery_events UNION ALL SELECT CAST(actual_datetime AS DATE) FROM delivery_events
  UNION ALL SELECT CAST(purchase_date AS DATE) FROM fuel_purchases UNION ALL SELECT CAST(maintenance_date AS DATE) FROM maintenance_records
  UNION ALL SELECT CAST(incident_date AS DATE) FROM safety_incidents),
     s AS (SELECT CAST(unnest(generate_series(min(x), max(x), INTERVAL 1 DAY)) AS DATE) AS calendar_date FROM d)
SELECT calendar_date, CAST(strftime(calendar_date, '%Y%m%d') AS INT) AS date_key, CAST(year(calendar_date) AS INT) AS year,
  CAST(quarter(calendar_date) AS INT) AS quarter, CAST(month(calendar_date) AS INT) AS month,
  CAST(day(calendar_date) AS INT) AS day_of_month, CAST(isodow(calendar_date) AS INT) AS day_of_week,
  CAST(date_trunc('month', calendar_date) AS DATE) AS month_start_date
FROM s
"""

# Fact tables of the star: (stored name, source table, business date column, other date columns).
STAR_FACTS = (
    ("fact_load", "loads", "load_date", ()),
    ("fact_trip", "trips", "dispatch_date", ()),
    ("fact_delivery_event", "delivery_events", "actual_datetime", ("scheduled_datetime",)),
    ("fact_fuel_purchase", "fuel_purchases", "purchase_date", ()),
    ("fact_maintenance", "maintenance_records", "maintenance_date", ()),
    ("fact_safety_incident", "safety_incidents", "incident_date", ()),
)
STAR_DIMENSIONS = (
    ("dim_truck", "trucks"), ("dim_driver", "drivers"), ("dim_customer", "customers"), ("dim_route", "routes"),
)


def star_fact(t: Tables, source: str, date_col: str, other_dates=()) -> DataFrame:
    """A fact table with integer date keys and year / month partition columns."""
    df = t[source]
    extra = [date_key(date_col).alias(f"{date_col}_key")] + [date_key(c).alias(f"{c}_key") for c in other_dates]
    return df.select("*", *extra, F.year(date_col).alias("year"), F.month(date_col).alias("month"))


def star_dimension(t: Tables, source: str) -> DataFrame:
    """A conformed dimension: the source rows, one per key (first column)."""
    df = t[source]
    return df.dropDuplicates([df.columns[0]])


def star_schema_build(t: Tables, out_dir: str, max_records_per_file: int = 5_000_000) -> DataFrame:
    """Write the star schema under ``out_dir`` and return a manifest of tables written.

    Manifest columns: table_name, kind ('dimension' or 'fact'), rows and path.
    Row counts are observed while each table is written (no second read).
    """
    spark = t.spark
    root = out_dir.rstrip("/")
    written = []

    def write(name: str, kind: str, df: DataFrame, partitioned: bool) -> None:
        seen = Observation(name)
        observed = df.observe(seen, F.count(F.lit(1)).alias("rows"))
        if partitioned:
            # Spark splits large months over tasks and lets small ones share one.
            (observed.hint("rebalance", "year", "month").write.mode("errorifexists")
             .option("maxRecordsPerFile", max_records_per_file)
             .partitionBy("year", "month").parquet(f"{root}/{name}"))
        else:
            observed.write.mode("errorifexists").parquet(f"{root}/{name}")
        written.append((name, kind, int(seen.get["rows"]), f"{root}/{name}"))

    for name, source in STAR_DIMENSIONS:
        write(name, "dimension", star_dimension(t, source), False)
    write("dim_date", "dimension", date_dimension(t), False)
    for name, source, date_col, others in STAR_FACTS:
        write(name, "fact", star_fact(t, source, date_col, others), True)
    # The manifest is one row per written table (11 rows), not data.
    return spark.createDataFrame(written, "table_name string, kind string, rows bigint, path string")
