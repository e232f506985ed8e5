"""Laws that tie the reports to each other, checked on the data set with dirty rows."""

import os

import pytest
from pyspark.sql import functions as F

from haulkpi.plans import customers
from haulkpi.sources import Tables


@pytest.fixture(scope="module")
def t(spark):
    from tests.conftest import data_root
    return Tables.parquet(spark, os.path.join(data_root(), "odd"))


def test_revenue_shares_add_to_one_hundred(t):
    rows = customers.customer_revenue_share(t).collect()
    total = sum(r.customer_revenue for r in rows if r.customer_revenue is not None)
    company = t.loads.agg(F.sum("revenue")).first()[0]
    assert total == pytest.approx(company)
    assert sum(r.revenue_share_pct or 0 for r in rows) == pytest.approx(100, abs=0.01 * len(rows))


def test_booking_mix_never_exceeds_loads(t):
    loads = {r.customer_id: r.n for r in t.loads.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n")).collect()}
    for r in customers.booking_mix(t).collect():
        assert r.spot_loads + r.contract_loads + r.dedicated_loads <= loads[r.customer_id]


def test_pareto_ends_at_one_hundred_percent(t):
    rows = customers.customer_revenue_pareto(t).orderBy("rank_position").collect()
    assert [r.rank_position for r in rows] == list(range(1, len(rows) + 1))
    assert rows[-1].cumulative_share_pct == pytest.approx(100.0)
    assert all(a.customer_revenue >= b.customer_revenue for a, b in zip(rows, rows[1:]))
