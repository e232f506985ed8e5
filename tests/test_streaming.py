"""Daily buckets fed by Structured Streaming: equal to the batch roll-up, restart-safe,
late rows routed to their month."""

import os
import tempfile

import pytest
from pyspark.errors import StreamingQueryException

from haulkpi import jobs
from haulkpi.streaming import buckets
from haulkpi.streaming.sources import stream_table
from tests.compare import assert_same_rows
from tests.helpers import d, make_tables, ts


def test_cost_buckets_equal_batch_rollup(spark, sf_tiny):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    fuel = stream_table(spark, sf_tiny, "fuel_purchases", glob="fuel_purchases.parquet")
    maint = stream_table(spark, sf_tiny, "maintenance_records", glob="maintenance_records.parquet")
    buckets.run_bucket_stream(buckets.cost_rows(fuel, maint), buckets.COST_BUCKETS, out, f"{out}/ckpt")
    assert_same_rows(buckets.read_buckets(spark, out, buckets.COST_BUCKETS), buckets.COST_DAILY_BUCKETS_SQL,
                     sf_tiny)


def test_a_table_in_several_files_is_streamed_whole(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = [_delivery(i, f"2024-03-0{1 + i % 3} 08:00") for i in range(6)]
    fuel = [{"fuel_purchase_id": i, "purchase_date": ts("2024-03-01 08:00"), "total_cost": 2.0} for i in range(4)]
    maintenance = [{"maintenance_id": 1, "maintenance_date": ts("2024-03-02 08:00"), "total_cost": 5.0}]
    t = make_tables(spark, delivery_events=rows, fuel_purchases=fuel, maintenance_records=maintenance)
    for name in ("delivery_events", "fuel_purchases", "maintenance_records"):
        t[name].repartition(3).write.parquet(f"{root}/{name}.parquet")
    days = jobs.delivery_daily_buckets_stream(spark, root).collect()
    assert {r.bucket_date: r.deliveries for r in days} == {d(f"2024-03-0{i}"): 2 for i in (1, 2, 3)}
    assert [(r.year, r.month, r.deliveries) for r in jobs.monthly_kpis_from_buckets(spark, root).collect()] == [(2024, 3, 6)]
    costs = jobs.cost_daily_buckets_stream(spark, root).collect()
    assert {r.cost_source: (r.row_count, r.cost_sum) for r in costs} == {"fuel": (4, 8.0), "maintenance": (1, 5.0)}


def _delivery(load_id, actual):
    return {"load_id": load_id, "event_type": "Delivery", "scheduled_datetime": ts("2024-01-01 00:00"),
            "actual_datetime": ts(actual) if actual else None, "detention_minutes": 5.0}


def _arrive(spark, root, name, rows):
    make_tables(spark, delivery_events=rows).delivery_events.coalesce(1).write.parquet(f"{root}/in/{name}")


def _drain(spark, root, on_late):
    stream = stream_table(spark, f"{root}/in/chunk_*", "delivery_events", glob="*.parquet", max_files_per_trigger=1)
    buckets.run_bucket_stream(stream, buckets.DELIVERY_BUCKETS, f"{root}/out", f"{root}/ckpt", lateness="3 days", on_late=on_late)


def _counts(spark, root):
    found = buckets.read_buckets(spark, f"{root}/out", buckets.DELIVERY_BUCKETS).collect()
    return {r.bucket_date: (r.deliveries, r.detention_count) for r in found}


def test_rows_for_closed_days_are_counted_and_routed(spark):
    root, months = tempfile.mkdtemp(prefix="run-", dir="/tmp"), []
    arrivals = [
        [_delivery(1, "2024-03-01 08:00"), _delivery(2, "2024-03-02 08:00"), _delivery(3, None)],
        [_delivery(4, "2024-03-20 08:00")],
        # arrives after the stream has seen 2024-03-20: 2024-03-18 is inside 3 days, 2024-02-10 is late
        [_delivery(5, "2024-03-18 08:00"), _delivery(6, "2024-02-10 08:00"), _delivery(7, None)],
    ]
    for i, rows in enumerate(arrivals):
        _arrive(spark, root, f"chunk_{i:03d}", rows)
    _drain(spark, root, months.append)
    assert _counts(spark, root) == {d("2024-03-01"): (1, 1), d("2024-03-02"): (1, 1), None: (2, 2), d("2024-03-20"): (1, 1),
                                    d("2024-03-18"): (1, 1), d("2024-02-10"): (1, 1)}
    assert months == [[(2024, 2)]]


def test_a_batch_that_failed_is_repeated_and_counts_once(spark):
    root, calls = tempfile.mkdtemp(prefix="run-", dir="/tmp"), []
    _arrive(spark, root, "chunk_0", [_delivery(1, "2024-03-01 08:00"), _delivery(2, "2024-03-20 08:00")])
    _drain(spark, root, calls.append)

    def fail(months):
        calls.append(months)
        raise RuntimeError("made up for the test")

    _arrive(spark, root, "chunk_1", [_delivery(3, "2024-03-01 09:00"), _delivery(4, "2024-01-05 08:00")])
    with pytest.raises(StreamingQueryException):
        _drain(spark, root, fail)
    assert _counts(spark, root) == {d("2024-03-01"): (1, 1), d("2024-03-20"): (1, 1)}
    for _ in range(2):
        _drain(spark, root, calls.append)
    assert _counts(spark, root) == {d("2024-03-01"): (2, 2), d("2024-03-20"): (1, 1), d("2024-01-05"): (1, 1)}
    assert [sorted(months) for months in calls] == [[(2024, 1), (2024, 3)]] * 2
