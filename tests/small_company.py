"""A made-up company of two trucks over two months, small enough to work every figure out by hand."""

from __future__ import annotations

from tests.helpers import d, make_tables, ts


def small_company(spark):
    at = lambda day, hour=0: ts(f"2024-{day} {hour:02d}:00")
    return make_tables(
        spark,
        trucks=[{"truck_id": 1, "model_year": 2010, "acquisition_date": d("2010-03-01"), "status": "Active"},
                {"truck_id": 2, "model_year": 2022, "acquisition_date": d("2022-03-01"), "status": "Active"},
                {"truck_id": 3, "model_year": 2020, "acquisition_date": d("2020-03-01"), "status": "Active"}],
        drivers=[{"driver_id": 1, "first_name": "Ann", "last_name": "Lee", "hire_date": d("2023-11-15"),
                  "home_terminal": "A", "driver_type": "Company"},
                 {"driver_id": 2, "first_name": "Bo", "last_name": None, "home_terminal": "B", "driver_type": "Owner"}],
        customers=[{"customer_id": 1, "customer_name": "Acme", "annual_revenue_potential": 3000.0,
                    "customer_type": "Contract", "primary_freight_type": "General"},
                   {"customer_id": 2, "customer_name": "Birch", "primary_freight_type": "Steel"}],
        routes=[{"route_id": i, "origin_city": "A", "origin_state": "AA", "destination_city": c,
                 "destination_state": "BB", "typical_distance_miles": 100.0 * i} for i, c in ((1, "B"), (2, "C"))],
        loads=[{"load_id": 1, "customer_id": 1, "route_id": 1, "load_date": at("01-05"), "revenue": 1000.0, "booking_type": "Spot"},
               {"load_id": 2, "customer_id": 2, "route_id": 2, "load_date": at("01-20"), "revenue": 500.0, "booking_type": "Contract"},
               {"load_id": 3, "customer_id": 1, "route_id": 1, "load_date": at("02-03"), "revenue": 400.0, "booking_type": "Spot"}],
        trips=[{"trip_id": i, "load_id": i, "truck_id": truck, "driver_id": truck, "dispatch_date": at(day),
                "actual_distance_miles": miles, "actual_duration_hours": 10.0, "fuel_consumed": fuel,
                "average_mpg": miles / fuel, "idle_time_hours": idle}
               for i, truck, day, miles, fuel, idle in ((1, 1, "01-06", 500.0, 100.0, 2.0), (2, 2, "01-21", 1000.0, 125.0, 1.0),
                                                        (3, 1, "02-04", 200.0, 50.0, 4.0))],
        delivery_events=[{"load_id": 1, "event_type": "Delivery", "scheduled_datetime": at("01-07", 10),
                          "actual_datetime": at("01-07", 9), "detention_minutes": 30.0},
                         {"load_id": 2, "event_type": "Delivery", "scheduled_datetime": at("01-22", 10),
                          "actual_datetime": at("01-23", 10), "detention_minutes": None}],
        fuel_purchases=[{"fuel_purchase_id": i, "truck_id": truck, "purchase_date": at(day), "total_cost": cost, "fuel_in_liter": 9.0}
                        for i, truck, day, cost in ((1, 1, "01-06", 100.0), (2, 2, "01-21", 60.0), (3, 1, "02-04", 50.0))],
        maintenance_records=[{"maintenance_id": 1, "truck_id": 1, "maintenance_date": at("01-10"), "total_cost": 200.0,
                              "labor_cost": 150.0, "parts_cost": 50.0, "downtime_hours": 5.0},
                             {"maintenance_id": 2, "truck_id": 1, "maintenance_date": at("02-10"), "total_cost": 350.0}],
        safety_incidents=[{"incident_id": 1, "truck_id": 1, "driver_id": 1, "incident_date": at("01-08"), "claim_amount": 300.0,
                           "at_fault_flag": 1, "preventable_flag": 0, "injury_flag": 1}])
