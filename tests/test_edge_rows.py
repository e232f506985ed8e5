"""Literal edge rows: each case is a handful of rows built here with a known answer.

All ids, names and amounts are made up for the tests."""

import pytest

from haulkpi.plans import customers, routes
from tests.helpers import d, make_tables, ts


def test_two_deliveries_repeat_route_revenue_only_per_event(spark):
    t = make_tables(
        spark, routes=[{"route_id": 9, "origin_city": "a", "origin_state": "b", "destination_city": "c",
                        "destination_state": "d"}],
        loads=[{"load_id": 1, "route_id": 9, "revenue": 100.0}],
        delivery_events=[
            {"load_id": 1, "event_type": "Delivery", "scheduled_datetime": ts("2024-01-01 10:00"),
             "actual_datetime": ts("2024-01-01 09:00")},
            {"load_id": 1, "event_type": "Delivery", "scheduled_datetime": ts("2024-01-01 10:00"),
             "actual_datetime": ts("2024-01-01 11:00")}])
    r = routes.route_summary(t).first()
    assert (r.total_loads, r.total_revenue, r.on_time_deliveries, r.late_deliveries, r.on_time_pct) == (
        2, 200.0, 1, 1, 50.0)
    r = routes.route_summary_dedup(t).first()
    assert (r.total_loads, r.total_revenue, r.deliveries, r.on_time_pct) == (1, 100.0, 2, 50.0)


def test_load_without_delivery_counts_in_route_denominator(spark):
    t = make_tables(
        spark, routes=[{"route_id": 1, "origin_city": "a", "origin_state": "b", "destination_city": "c",
                        "destination_state": "d"},
                       {"route_id": 2, "origin_city": "a", "origin_state": "b", "destination_city": "c",
                        "destination_state": "d"}],
        loads=[{"load_id": 1, "route_id": 1, "revenue": 10.0}, {"load_id": 2, "route_id": 1, "revenue": 30.0}],
        delivery_events=[{"load_id": 1, "event_type": "Delivery", "scheduled_datetime": ts("2024-01-01 10:00"),
                          "actual_datetime": ts("2024-01-01 10:00")}])
    got = {r.route_id: r for r in routes.route_summary(t).collect()}
    assert (got[1].total_loads, got[1].on_time_deliveries, got[1].on_time_pct) == (2, 1, 50.0)
    assert (got[2].total_loads, got[2].total_revenue, got[2].on_time_pct) == (0, None, None)


def test_booking_types_outside_the_three_count_in_none(spark):
    t = make_tables(spark, loads=[{"load_id": i, "customer_id": 1, "booking_type": b}
                                  for i, b in enumerate(["Spot", "spot", "Spot ", None, "Other", "Contract"])])
    r = customers.booking_mix(t).first()
    assert (r.spot_loads, r.contract_loads, r.dedicated_loads) == (1, 1, 0)


@pytest.mark.parametrize("potential,expected", [(0.0, None), (None, None), (-200.0, -50.0), (400.0, 25.0)])
def test_realization_with_zero_null_or_negative_potential(spark, potential, expected):
    t = make_tables(spark, customers=[{"customer_id": 1, "customer_name": " ACME ",
                                       "annual_revenue_potential": potential, "primary_freight_type": "x"}],
                    loads=[{"load_id": 1, "customer_id": 1, "revenue": 100.0}])
    r = customers.revenue_realization(t).first()
    assert (r.customer_name, r.revenue_realization_pct) == (" ACME ", expected)


def test_customer_without_loads_keeps_null_actual(spark):
    t = make_tables(spark, customers=[{"customer_id": 1, "customer_name": "a", "annual_revenue_potential": 5.0,
                                       "primary_freight_type": "x"}])
    r = customers.revenue_realization(t).first()
    assert (r.actual_revenue, r.revenue_realization_pct) == (None, None)
