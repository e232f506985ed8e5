"""Approximate reports against exact brute force, and the forecast on held-out months."""

import math
import os

import pytest
from pyspark.sql import functions as F

from haulkpi.functions import minutes_between
from haulkpi.plans import customers, routes
from haulkpi.sources import Tables


@pytest.fixture(scope="module")
def t(spark):
    from tests.conftest import data_root
    return Tables.parquet(spark, os.path.join(data_root(), "odd"))


def _rank_ok(values, q, got):
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return any(abs(r - target) <= max(1, 0.01 * n) for r in ranks)


def test_revenue_percentiles_are_values_near_the_exact_rank(t):
    values = {}
    for r in t.loads.filter(F.col("revenue").isNotNull()).select("booking_type", "revenue").collect():
        values.setdefault(r.booking_type, []).append(r.revenue)
    for r in customers.revenue_percentiles_by_booking_type(t).collect():
        assert r.loads == len(values[r.booking_type])
        assert _rank_ok(values[r.booking_type], 0.5, r.p50_revenue)
        assert _rank_ok(values[r.booking_type], 0.9, r.p90_revenue)


def test_delay_percentiles_are_values_near_the_exact_rank(t):
    d = t.delivery_events.filter((F.col("event_type") == "Delivery") & F.col("actual_datetime").isNotNull()
                                 & F.col("scheduled_datetime").isNotNull())
    d = d.join(t.loads.filter(F.col("route_id").isNotNull()).select("load_id", "route_id"), "load_id")
    values = {}
    for r in d.select("route_id", minutes_between("scheduled_datetime", "actual_datetime").alias("x")).collect():
        values.setdefault(r.route_id, []).append(r.x)
    got = routes.delivery_delay_percentiles_by_route(t).collect()
    assert {r.route_id for r in got} == set(values)
    for r in got:
        assert r.deliveries == len(values[r.route_id])
        for q, v in ((0.5, r.p50_delay), (0.9, r.p90_delay), (0.99, r.p99_delay)):
            assert _rank_ok(values[r.route_id], q, v)
