"""Every report of a made-up company with figures worked out by hand.

Two trucks carry three loads. January: revenue 1000 + 500, fuel 100 + 60, one repair of 200,
one of two deliveries late, one incident. February: revenue 400, fuel 50, a repair of 350 and
no delivery. A third truck never drives.
"""

import datetime as dt
from decimal import Decimal

import pytest

from haulkpi.plans import customers, loads, routes
from tests.small_company import small_company

D = Decimal
YEAR_END = "2024-12-31"


def day(month, day, hour=0):
    return dt.datetime(2024, month, day, hour)


@pytest.fixture(scope="module")
def company(spark):
    return small_company(spark)


def test_segments_have_all_subtotals_and_keep_missing_types_apart(company):
    segments = [("Contract", "General", "Spot", 2, 1400.0), (None, "Steel", "Contract", 1, 500.0)]
    columns = ("customer_type", "primary_freight_type", "booking_type")
    expected = [("total", None, None, None, 3, 1900.0, 100.0)]
    for kept in ((0,), (1,), (2,), (0, 1), (0, 2), (1, 2), (0, 1, 2)):
        for *names, loads_, revenue in segments:
            expected.append(("+".join(columns[i] for i in kept), *[n if i in kept else None for i, n in enumerate(names)],
                             loads_, revenue, pytest.approx(revenue / 19)))
    got = customers.segment_revenue_subtotals(company).collect()
    assert sorted(map(tuple, got), key=str) == sorted(expected, key=lambda row: str(row[:6]))
    assert customers.segment_revenue_subtotals(company.replace(loads=company.loads.limit(0))).count() == 0
