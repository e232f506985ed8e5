"""The dashboard reports as tables of a database."""

from __future__ import annotations

from pyspark.sql import DataFrame

from haulkpi.plans import customers, drivers, executive, fleet, routes
from haulkpi.sources import Tables
from haulkpi.sources.catalog import save_table

DATABASE = "freight_reports"
REPORTS = {
    "truck_trip_summary": fleet.truck_trip_summary, "truck_maintenance_summary": fleet.truck_maintenance_summary,
    "truck_incident_summary": fleet.truck_incident_summary, "idle_truck_diagnostic": fleet.idle_truck_diagnostic,
    "fleet_monthly": fleet.fleet_monthly, "fleet_risk_score": fleet.fleet_risk_score,
    "driver_trip_monthly": drivers.driver_trip_monthly, "driver_revenue_monthly": drivers.driver_revenue_monthly,
    "driver_delivery_monthly": drivers.driver_delivery_monthly, "driver_incident_monthly": drivers.driver_incident_monthly,
    "driver_monthly": drivers.driver_monthly, "exec_kpi_summary": executive.exec_kpi_summary,
    "exec_monthly_trend": executive.exec_monthly_trend, "customer_segment_summary": customers.customer_segment_summary,
    "route_summary": routes.route_summary,
}


def publish_reports(t: Tables, database: str = DATABASE) -> DataFrame:
    """Publish the fifteen dashboard reports as tables of ``database``; a rerun replaces them.

    Returns (report_name, row_count, column_count), counted in the published tables. The risk score
    reads the truck months published before it.
    """
    published = {}
    for name, report in REPORTS.items():
        rows = report(t, fleet=published["fleet_monthly"]) if name == "fleet_risk_score" else report(t)
        published[name] = save_table(rows.write, t.spark, database, name)
    return t.spark.createDataFrame([(name, rows.count(), len(rows.columns)) for name, rows in published.items()],
                                   "report_name string, row_count bigint, column_count int")
