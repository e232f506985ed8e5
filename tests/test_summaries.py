"""Stored sketches against exact counts and ranks."""

import datetime as dt
import math
import random
import tempfile
from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from haulkpi.plans import summaries
from tests.helpers import make_tables

DAY0 = dt.datetime(2023, 1, 1, 12)


@pytest.fixture(scope="module")
def bookings(spark):
    """Made-up loads: 60,000 customers who come and go, one of whom books a third of all loads."""
    r = random.Random(1)
    rows = []
    for i in range(120_000):
        day = r.randrange(360)
        customer = 7 if i % 3 == 0 else day * 100 + r.randrange(25_000)
        rows.append((i, None if i % 50 == 1 else customer, None, None if i % 70 == 0 else DAY0 + dt.timedelta(days=day), 1.0, None))
    loads = spark.createDataFrame(rows, make_tables(spark).loads.schema)
    active = defaultdict(set)
    for _, customer, _, date, *_ in rows:
        if date is not None and customer is not None:
            active[date.date()].add(customer)
    days = summaries.store_customer_days(make_tables(spark).replace(loads=loads), tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/days")
    return days, lambda first, last: set().union(*(c for d, c in active.items() if first <= d <= last)), rows


def _near(row, now, before):
    allowed = 0.05 * len(now | before)
    exact = (len(now), len(now & before), len(before - now))
    return all(abs(a - b) <= allowed for a, b in zip((row.active_customers, row.returning_customers, row.lost_customers), exact))


def test_customers_of_quarters_and_of_any_days(bookings):
    days, active, rows = bookings
    quarters = [dt.date(2022, 10, 1), *(dt.date(2023, m, 1) for m in (1, 4, 7, 10)), dt.date(2024, 1, 1)]
    got = {r.quarter: r for r in summaries.customer_retention(days).collect()}
    assert sorted(got) == [1, 2, 3, 4] and sum(r.total_loads for r in got.values()) == sum(row[3] is not None for row in rows)
    one = dt.timedelta(days=1)
    for q in range(1, 5):
        assert _near(got[q], active(quarters[q], quarters[q + 1] - one), active(quarters[q - 1], quarters[q] - one))
    for first, n in ((dt.date(2023, 3, 9), 1), (dt.date(2023, 5, 20), 45), (dt.date(2023, 1, 1), 30)):
        last = first + (n - 1) * one
        row, = summaries.customer_retention_between(days, first, last).collect()
        assert _near(row, active(first, last), active(first - n * one, first - one)) and row.year is None
        assert row.total_loads == sum(d is not None and first <= d.date() <= last for _, _, _, d, *_ in rows)
    row, = summaries.customer_retention_between(days, dt.date(2030, 1, 1), dt.date(2030, 1, 9)).collect()
    assert tuple(row)[2:] == (0, 0, 0, 0)


def test_delays_of_lanes_have_nearly_the_right_rank(spark):
    r = random.Random(2)
    # made up for the test: one busy lane, one with a few deliveries, many equal delays
    delays = [(1, m, round(r.gauss(0, 90)) if r.random() < 0.5 else r.gauss(30, 400)) for m in range(1, 7) for _ in range(9_000)]
    delays += [(2, 1, 5.0), (2, 2, -3.0), (2, 3, 60.5), (2, 5, 1.0)]
    at = lambda m, minutes: dt.datetime(2024, m, 15) + dt.timedelta(minutes=minutes)
    t = make_tables(spark, loads=[{"load_id": i, "route_id": i} for i in (1, 2)] + [{"load_id": 3}])
    schema = t.delivery_events.schema
    events = [(lane, "Delivery", at(m, 0), at(m, d), None) for lane, m, d in delays]
    events += [(2, "delivery", at(1, 0), at(1, 9), None), (2, "Delivery", None, at(1, 0), None), (3, "Delivery", at(1, 0), at(1, 0), None)]
    months = summaries.store_lane_months(t.replace(delivery_events=spark.createDataFrame(events, schema).repartition(9)),
                                         tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/lanes")
    got = summaries.lane_delay_trend(months).collect()
    exact = defaultdict(list)
    for lane, m, d in delays:
        exact[lane, (m + 2) // 3].append((at(m, d) - at(m, 0)).total_seconds() / 60)
    assert {(r.route_id, r.quarter) for r in got} == set(exact)
    for r in got:
        values = sorted(exact[r.route_id, r.quarter])
        assert (r.deliveries, r.late_deliveries) == (len(values), sum(v > 0 for v in values))
        for q, value in ((0.5, r.p50_delay), (0.9, r.p90_delay)):
            low, high = bisect_left(values, value - 1e-6) + 1, bisect_right(values, value + 1e-6)
            rank, allowed = math.ceil(q * len(values)), max(1, 0.01 * len(values))
            assert low <= high and low - allowed <= rank <= high + allowed
