"""Per-day additive buckets kept by a Structured Streaming query.

A streaming ``groupBy`` per day holds the sums in Spark's own state, and its checkpoint sees to
it that every row counts once, also after a stop. Each micro-batch replaces the table of buckets
with the current ones: a row for each day and source, however many rows came in.

Rows may come late. A day closes once the stream has seen a day long enough after it. If a
closed day's bucket changes, the stored monthly facts of its month are out of date, and
the batch asks for their refresh.

Only counts and sums live in buckets; ratios and means are derived when read.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haulkpi.functions import is_delivery, late, on_time, percent, ratio, rounded
from haulkpi.operators import materialize


@dataclass(frozen=True)
class BucketSpec:
    """How a source becomes buckets.

    ``project`` maps raw rows to ``bucket_date``, any extra key columns and measure inputs;
    ``keys`` are the bucket keys; ``measures`` the additive aggregates (name ->
    expression over projected rows).
    """
    project: Callable[[DataFrame], DataFrame]
    keys: Sequence[str]
    measures: dict[str, Callable[[], Column]]


def _delivery_rows(df: DataFrame) -> DataFrame:
    d = df.filter(is_delivery())
    return d.select(F.to_date("actual_datetime").alias("bucket_date"),
                    on_time().alias("_on"), late().alias("_late"),
                    F.col("detention_minutes").alias("_det"))


DELIVERY_BUCKETS = BucketSpec(
    project=_delivery_rows,
    keys=("bucket_date",),
    measures={
        "deliveries": lambda: F.count(F.lit(1)),
        "on_time": lambda: F.count_if(F.col("_on")),
        "late": lambda: F.count_if(F.col("_late")),
        "detention_sum": lambda: F.coalesce(F.sum("_det"), F.lit(0.0)),
        "detention_count": lambda: F.count("_det"),
    },
)


def cost_rows(fuel: DataFrame | None = None, maintenance: DataFrame | None = None) -> DataFrame:
    """Fuel and maintenance rows in one shape: one row per cost record."""
    parts = []
    if fuel is not None:
        parts.append(fuel.select(F.to_date("purchase_date").alias("bucket_date"),
                                 F.lit("fuel").alias("cost_source"),
                                 F.col("total_cost").alias("_cost"), F.lit(None).cast("double").alias("_down"),
                                 F.col("fuel_in_liter").alias("_liters")))
    if maintenance is not None:
        parts.append(maintenance.select(F.to_date("maintenance_date").alias("bucket_date"),
                                        F.lit("maintenance").alias("cost_source"),
                                        F.col("total_cost").alias("_cost"), F.col("downtime_hours").alias("_down"),
                                        F.lit(None).cast("double").alias("_liters")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


COST_BUCKETS = BucketSpec(
    project=lambda df: df,
    keys=("bucket_date", "cost_source"),
    measures={
        "row_count": lambda: F.count(F.lit(1)),
        "cost_sum": lambda: F.coalesce(F.sum("_cost"), F.lit(0.0)),
        "downtime_sum": lambda: F.coalesce(F.sum("_down"), F.lit(0.0)),
        "liters_sum": lambda: F.coalesce(F.sum("_liters"), F.lit(0.0)),
    },
)


def _closed_and_changed(before: DataFrame, now: DataFrame, lateness: str) -> list[tuple[int, int]]:
    """(year, month) of the days that had closed in ``before`` and have another bucket ``now``."""
    newest = before.agg(F.max("bucket_date")).first()[0]
    changed = now.exceptAll(before).filter(F.col("bucket_date") < F.lit(newest) - F.expr(f"INTERVAL {lateness}"))
    # at most one for each calendar month
    return [tuple(r) for r in changed.select(F.year("bucket_date"), F.month("bucket_date")).distinct().collect()]


def run_bucket_stream(stream: DataFrame, spec: BucketSpec, out_dir: str, checkpoint_dir: str,
                      lateness: str = "3 days", available_now: bool = True,
                      processing_time: str | None = None,
                      on_late: Callable[[list[tuple[int, int]]], object] | None = None):
    """Start the bucket query over ``stream`` (raw rows of the source) and, with
    ``available_now``, run it until the source is drained.

    The buckets are written to ``out_dir`` (see :func:`read_buckets`); ``checkpoint_dir`` keeps Spark's
    state and which rows it has counted. ``on_late`` is called with the months of closed days
    that late rows changed, before the buckets are replaced. A batch that is repeated after a failure
    may call it again, so it must be safe to repeat.
    """
    path = f"{out_dir.rstrip('/')}/buckets"

    def publish(result: DataFrame, _batch_id: int) -> None:
        now = materialize(result)
        if on_late is not None:
            try:
                months = _closed_and_changed(now.sparkSession.read.schema(now.schema).parquet(path), now, lateness)
            except AnalysisException:  # nothing is published yet
                months = []
            if months:
                on_late(months)
        now.coalesce(1).write.mode("overwrite").parquet(path)

    daily = spec.project(stream).groupBy(*spec.keys).agg(*[fn().alias(n) for n, fn in spec.measures.items()])
    writer = daily.writeStream.outputMode("complete").foreachBatch(publish).option("checkpointLocation", checkpoint_dir)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def read_buckets(spark: SparkSession, out_dir: str, spec: BucketSpec) -> DataFrame:
    """The buckets after the latest micro-batch."""
    return spark.read.parquet(f"{out_dir.rstrip('/')}/buckets").select(*spec.keys, *spec.measures)


def monthly_kpis_from_buckets(buckets: DataFrame) -> DataFrame:
    """Monthly delivery KPIs re-rolled from daily delivery buckets, no event is reread."""
    agg = buckets.groupBy(F.year("bucket_date").alias("year"), F.month("bucket_date").alias("month")).agg(
        F.sum("deliveries").alias("deliveries"), F.sum("on_time").alias("on_time"),
        F.sum("late").alias("late"), F.sum("detention_sum").alias("_ds"),
        F.sum("detention_count").alias("_dc"))
    return agg.select("year", "month", F.col("deliveries").cast("long"), F.col("on_time").cast("long"),
                      F.col("late").cast("long"), percent("on_time", "deliveries").alias("on_time_pct"),
                      rounded(ratio("_ds", "_dc")).alias("avg_detention_minutes"))


DELIVERY_DAILY_BUCKETS_SQL = """
SELECT CAST(actual_datetime AS DATE) AS bucket_date, count(*) AS deliveries,
  count(*) FILTER (WHERE actual_datetime <= scheduled_datetime) AS on_time,
  count(*) FILTER (WHERE actual_datetime > scheduled_datetime) AS late,
  coalesce(sum(detention_minutes), 0) AS detention_sum, count(detention_minutes) AS detention_count
FROM delivery_events WHERE event_type = 'Delivery' GROUP BY ALL
"""

COST_DAILY_BUCKETS_SQL = """
SELECT CAST(purchase_date AS DATE) AS bucket_date, 'fuel' AS cost_source, count(*) AS row_count,
  coalesce(sum(total_cost), 0) AS cost_sum, 0.0::DOUBLE AS downtime_sum, coalesce(sum(fuel_in_liter), 0) AS liters_sum
FROM fuel_purchases GROUP BY ALL
UNION ALL
SELECT CAST(maintenance_date AS DATE), 'maintenance', count(*), coalesce(sum(total_cost), 0),
  coalesce(sum(downtime_hours), 0), 0.0::DOUBLE
FROM maintenance_records GROUP BY ALL
"""

MONTHLY_KPIS_FROM_BUCKETS_SQL = """
WITH b AS (""" + DELIVERY_DAILY_BUCKETS_SQL + """)
SELECT CAST(year(bucket_date) AS INT) AS year, CAST(month(bucket_date) AS INT) AS month,
  CAST(sum(deliveries) AS BIGINT) AS deliveries, CAST(sum(on_time) AS BIGINT) AS on_time, CAST(sum(late) AS BIGINT) AS late,
  CAST(ROUND(CAST(sum(on_time) * 100.0 / nullif(sum(deliveries), 0) AS DECIMAL(38,10)), 2) AS DOUBLE) AS on_time_pct,
  CAST(ROUND(CAST(sum(detention_sum) / nullif(sum(detention_count), 0) AS DECIMAL(38,10)), 2) AS DOUBLE) AS avg_detention_minutes
FROM b GROUP BY ALL
"""
