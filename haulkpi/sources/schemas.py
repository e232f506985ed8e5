"""Declared schemas of the freight tables.

Schemas are fixed here and never inferred from data. Every column is nullable:
the operational feeds deliver nulls in keys, dates and measures, and the
reports define what a null means for each measure.
"""

from pyspark.sql import types as T

_L = T.LongType()
_D = T.DoubleType()
_S = T.StringType()
_I = T.IntegerType()
_TS = T.TimestampNTZType()
_DT = T.DateType()


def _schema(*fields):
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


TABLE_SCHEMAS: dict[str, T.StructType] = {
    "loads": _schema(
        ("load_id", _L), ("customer_id", _L), ("route_id", _L),
        ("load_date", _TS), ("revenue", _D), ("booking_type", _S),
    ),
    "trips": _schema(
        ("trip_id", _L), ("load_id", _L), ("truck_id", _L), ("driver_id", _L),
        ("dispatch_date", _TS), ("actual_distance_miles", _D),
        ("actual_duration_hours", _D), ("fuel_consumed", _D),
        ("average_mpg", _D), ("idle_time_hours", _D),
    ),
    "delivery_events": _schema(
        ("load_id", _L), ("event_type", _S), ("scheduled_datetime", _TS),
        ("actual_datetime", _TS), ("detention_minutes", _D),
    ),
    "fuel_purchases": _schema(
        ("fuel_purchase_id", _L), ("truck_id", _L), ("purchase_date", _TS),
        ("fuel_in_liter", _D), ("total_cost", _D),
    ),
    "maintenance_records": _schema(
        ("maintenance_id", _L), ("truck_id", _L), ("maintenance_date", _TS),
        ("total_cost", _D), ("labor_cost", _D), ("parts_cost", _D),
        ("downtime_hours", _D),
    ),
    "safety_incidents": _schema(
        ("incident_id", _L), ("truck_id", _L), ("driver_id", _L),
        ("incident_date", _TS), ("claim_amount", _D), ("vehicle_damage_cost", _D),
        ("cargo_damage_cost", _D), ("at_fault_flag", _I), ("preventable_flag", _I),
        ("injury_flag", _I),
    ),
    "trucks": _schema(
        ("truck_id", _L), ("model_year", _I), ("acquisition_date", _DT),
        ("acquisition_mileage", _D), ("fuel_type", _S), ("status", _S),
    ),
    "drivers": _schema(
        ("driver_id", _L), ("first_name", _S), ("last_name", _S),
        ("hire_date", _DT), ("termination_date", _DT), ("home_terminal", _S),
        ("driver_type", _S),
    ),
    "customers": _schema(
        ("customer_id", _L), ("customer_name", _S),
        ("annual_revenue_potential", _D), ("customer_type", _S),
        ("primary_freight_type", _S),
    ),
    "routes": _schema(
        ("route_id", _L), ("origin_city", _S), ("origin_state", _S),
        ("destination_city", _S), ("destination_state", _S),
        ("typical_distance_miles", _D),
    ),
}

TABLE_NAMES: tuple[str, ...] = tuple(TABLE_SCHEMAS)

FACT_TABLES = ("loads", "trips", "delivery_events", "fuel_purchases",
               "maintenance_records", "safety_incidents")
DIMENSION_TABLES = ("trucks", "drivers", "customers", "routes")

# The business date of each fact table: it decides the month a row reports in.
DATE_COLUMNS: dict[str, tuple[str, ...]] = {
    "loads": ("load_date",),
    "trips": ("dispatch_date",),
    "delivery_events": ("scheduled_datetime", "actual_datetime"),
    "fuel_purchases": ("purchase_date",),
    "maintenance_records": ("maintenance_date",),
    "safety_incidents": ("incident_date",),
}

# Foreign keys checked by the data quality report: (table, column) -> (dimension, key).
FOREIGN_KEYS: tuple[tuple[str, str, str, str], ...] = (
    ("loads", "customer_id", "customers", "customer_id"),
    ("loads", "route_id", "routes", "route_id"),
    ("trips", "load_id", "loads", "load_id"),
    ("trips", "truck_id", "trucks", "truck_id"),
    ("trips", "driver_id", "drivers", "driver_id"),
    ("delivery_events", "load_id", "loads", "load_id"),
    ("fuel_purchases", "truck_id", "trucks", "truck_id"),
    ("maintenance_records", "truck_id", "trucks", "truck_id"),
    ("safety_incidents", "truck_id", "trucks", "truck_id"),
    ("safety_incidents", "driver_id", "drivers", "driver_id"),
)
