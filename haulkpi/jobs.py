"""One entry point per report: ``job(spark, data_dir, **parameters) -> DataFrame``.

``data_dir`` holds the ten tables as ``<name>.parquet``. Parameters have
defaults; reports that write tables put them in
a new folder under :func:`haulkpi.operators.output_root` and return what they
wrote. ``python -m haulkpi`` runs any of them from the command line.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulkpi.operators import fresh_path, output_root
from haulkpi.plans import (
    costs, customers, drivers, executive, fleet, loads, materialize, publish, quality, routes, star, summaries,
)
from haulkpi.sources import TABLE_SCHEMAS, Tables, catalog, codes
from haulkpi.sources.load import load_raw_tables as _load_raw_tables
from haulkpi.streaming import buckets
from haulkpi.streaming.sources import stream_table

log = logging.getLogger(__name__)


def _t(spark: SparkSession, data_dir: str) -> Tables:
    return Tables.parquet(spark, data_dir)


def _latest_business_date(t: Tables) -> str:
    """The last load date of the data set, used as the reporting date (one value)."""
    value = t.loads.agg(F.max(F.to_date("load_date")).alias("d")).first()["d"]
    return str(value)


# -- fleet ---------------------------------------------------------------------------
def truck_trip_summary(spark, data_dir): return fleet.truck_trip_summary(_t(spark, data_dir))
def truck_maintenance_summary(spark, data_dir): return fleet.truck_maintenance_summary(_t(spark, data_dir))
def truck_incident_summary(spark, data_dir): return fleet.truck_incident_summary(_t(spark, data_dir))
def idle_truck_diagnostic(spark, data_dir): return fleet.idle_truck_diagnostic(_t(spark, data_dir))
def truck_lifetime_profile(spark, data_dir): return fleet.truck_lifetime_profile(_t(spark, data_dir))
def fleet_monthly(spark, data_dir): return fleet.fleet_monthly(_t(spark, data_dir))
def fleet_risk_score(spark, data_dir): return fleet.fleet_risk_score(_t(spark, data_dir))
def top_risky_trucks(spark, data_dir, k=20): return fleet.top_risky_trucks(_t(spark, data_dir), k)
def active_idle_trucks(spark, data_dir): return fleet.active_idle_trucks(_t(spark, data_dir))
def fleet_utilization(spark, data_dir): return fleet.fleet_utilization(_t(spark, data_dir))
def maintenance_cost_per_truck(spark, data_dir): return fleet.maintenance_cost_per_truck(_t(spark, data_dir))
def low_activity_trucks(spark, data_dir, threshold=5):
    return fleet.low_activity_trucks(_t(spark, data_dir), threshold)
def truck_fuel_efficiency(spark, data_dir): return fleet.truck_fuel_efficiency(_t(spark, data_dir))
def truck_maintenance_burden(spark, data_dir): return fleet.truck_maintenance_burden(_t(spark, data_dir))
def truck_incident_exposure(spark, data_dir): return fleet.truck_incident_exposure(_t(spark, data_dir))
def approx_active_entities_monthly(spark, data_dir):
    return fleet.approx_active_entities_monthly(_t(spark, data_dir))
def active_idle_trucks_as_written(spark, data_dir):
    return fleet.active_idle_trucks_as_written(_t(spark, data_dir))
def truck_monthly_ranking(spark, data_dir): return fleet.truck_monthly_ranking(_t(spark, data_dir))
def maintenance_due_list(spark, data_dir): return fleet.maintenance_due_list(_t(spark, data_dir))
def truck_profitability(spark, data_dir): return costs.truck_profitability(_t(spark, data_dir))
def fuel_cost_variance(spark, data_dir): return costs.fuel_cost_variance(_t(spark, data_dir))
def underutilized_trucks(spark, data_dir): return fleet.underutilized_trucks(_t(spark, data_dir))


def truck_age_vs_maintenance(spark, data_dir, as_of=None):
    t = _t(spark, data_dir)
    return fleet.truck_age_vs_maintenance(t, as_of=as_of or _latest_business_date(t))


def age_cost_association(spark, data_dir, as_of=None):
    t = _t(spark, data_dir)
    return fleet.age_cost_association(t, as_of=as_of or _latest_business_date(t))


def fleet_monthly_slice(spark, data_dir, year=None, month_from=1, month_to=6, truck_ids=None):
    """Unless told otherwise, the first half of the latest dispatch year and all trucks."""
    t = _t(spark, data_dir)
    return fleet.fleet_monthly_slice(t, year or int(_latest_business_date(t)[:4]), month_from, month_to, truck_ids)


# -- drivers -------------------------------------------------------------------------
def driver_trip_monthly(spark, data_dir): return drivers.driver_trip_monthly(_t(spark, data_dir))
def driver_revenue_monthly(spark, data_dir): return drivers.driver_revenue_monthly(_t(spark, data_dir))
def driver_revenue_monthly_dedup(spark, data_dir):
    return drivers.driver_revenue_monthly_dedup(_t(spark, data_dir))
def driver_delivery_monthly(spark, data_dir): return drivers.driver_delivery_monthly(_t(spark, data_dir))
def driver_incident_monthly(spark, data_dir): return drivers.driver_incident_monthly(_t(spark, data_dir))
def driver_monthly(spark, data_dir): return drivers.driver_monthly(_t(spark, data_dir))
def active_drivers(spark, data_dir): return drivers.active_drivers(_t(spark, data_dir))
def driver_trip_revenue(spark, data_dir): return drivers.driver_trip_revenue(_t(spark, data_dir))
def driver_on_time(spark, data_dir): return drivers.driver_on_time(_t(spark, data_dir))
def driver_idle_hours(spark, data_dir): return drivers.driver_idle_hours(_t(spark, data_dir))
def driver_incident_exposure(spark, data_dir): return drivers.driver_incident_exposure(_t(spark, data_dir))
def driver_monthly_productivity(spark, data_dir):
    return drivers.driver_monthly_productivity(_t(spark, data_dir))
def driver_productivity_monthly(spark, data_dir):
    return drivers.driver_productivity_monthly(_t(spark, data_dir))
def driver_scorecard(spark, data_dir): return drivers.driver_scorecard(_t(spark, data_dir))
def driver_monthly_ranking(spark, data_dir): return drivers.driver_monthly_ranking(_t(spark, data_dir))


def _stored_fact(spark, data_dir, name) -> DataFrame:
    """The fact stored in the folder that ``spark.haulkpi.facts.dir`` names; unset: this one fact, stored anew.
    Facts of another data folder are refused."""
    t, facts = _t(spark, data_dir), spark.conf.get("spark.haulkpi.facts.dir", None)
    if not facts:
        return materialize.store_fact(t, fresh_path(output_root(spark), "monthly_facts"), name)
    materialize.check_source(t, facts)
    return materialize.stored_fact(t, facts, name)


def driver_period_report(spark, data_dir, year=None, month_from=1, month_to=12, driver_ids=None):
    return drivers.driver_period_report(_stored_fact(spark, data_dir, "driver_monthly"), year, month_from, month_to,
                                        driver_ids)


# -- executive ---------------------------------------------------------------------------
def exec_kpi_summary(spark, data_dir): return executive.exec_kpi_summary(_t(spark, data_dir))
def exec_monthly_trend(spark, data_dir): return executive.exec_monthly_trend(_t(spark, data_dir))
def load_revenue_snapshot(spark, data_dir): return executive.load_revenue_snapshot(_t(spark, data_dir))
def operating_cost_snapshot(spark, data_dir): return executive.operating_cost_snapshot(_t(spark, data_dir))
def on_time_pct(spark, data_dir): return executive.on_time_pct(_t(spark, data_dir))
def monthly_revenue_trend(spark, data_dir): return executive.monthly_revenue_trend(_t(spark, data_dir))
def monthly_on_time_trend(spark, data_dir): return executive.monthly_on_time_trend(_t(spark, data_dir))
def yearly_revenue_vs_cost(spark, data_dir): return executive.yearly_revenue_vs_cost(_t(spark, data_dir))
def revenue_growth(spark, data_dir): return executive.revenue_growth(_t(spark, data_dir))
def cost_revenue_ratio_trend(spark, data_dir): return executive.cost_revenue_ratio_trend(_t(spark, data_dir))
def exec_yearly_comparison(spark, data_dir, month_from=1, month_to=12):
    return executive.exec_yearly_comparison(_stored_fact(spark, data_dir, "exec_monthly_trend"), month_from, month_to)
def claims_by_severity(spark, data_dir): return executive.claims_by_severity(_t(spark, data_dir))
def kpi_alerts(spark, data_dir, on_time_target=85.0, margin_floor=15.0, margin_ceiling=25.0):
    return executive.kpi_alerts(_t(spark, data_dir), on_time_target, margin_floor, margin_ceiling)
def trend_quality_check(spark, data_dir): return executive.trend_quality_check(_t(spark, data_dir))
def monthly_kpi_anomalies(spark, data_dir): return executive.monthly_kpi_anomalies(_t(spark, data_dir))
def revenue_forecast(spark, data_dir, horizon=6):
    return executive.revenue_forecast(_t(spark, data_dir), horizon=horizon)


# -- customers and routes ----------------------------------------------------------------
def top_customers(spark, data_dir, k=10): return customers.top_customers(_t(spark, data_dir), k)
def customer_revenue_share(spark, data_dir): return customers.customer_revenue_share(_t(spark, data_dir))
def revenue_realization(spark, data_dir): return customers.revenue_realization(_t(spark, data_dir))
def booking_mix(spark, data_dir): return customers.booking_mix(_t(spark, data_dir))
def customer_late_deliveries(spark, data_dir): return customers.customer_late_deliveries(_t(spark, data_dir))
def active_customers_monthly(spark, data_dir): return customers.active_customers_monthly(_t(spark, data_dir))
def high_value_low_service(spark, data_dir): return customers.high_value_low_service(_t(spark, data_dir))
def customer_revenue_pareto(spark, data_dir): return customers.customer_revenue_pareto(_t(spark, data_dir))
def customer_monthly_ranking(spark, data_dir): return customers.customer_monthly_ranking(_t(spark, data_dir))
def customer_segment_summary(spark, data_dir): return customers.customer_segment_summary(_t(spark, data_dir))
def revenue_percentiles_by_booking_type(spark, data_dir):
    return customers.revenue_percentiles_by_booking_type(_t(spark, data_dir))
def customer_dashboard_kpis(spark, data_dir): return customers.customer_dashboard_kpis(_t(spark, data_dir))
def customer_route_profitability(spark, data_dir): return loads.customer_route_profitability(_t(spark, data_dir))
def load_lifecycle(spark, data_dir): return loads.load_lifecycle(_t(spark, data_dir))
def segment_revenue_subtotals(spark, data_dir): return customers.segment_revenue_subtotals(_t(spark, data_dir))
def lane_driver_record(spark, data_dir): return routes.lane_driver_record(_t(spark, data_dir))


def customer_retention(spark, data_dir, first_day=None, last_day=None):
    """Per calendar quarter; with two ISO dates, for the days between them (inclusive) instead."""
    days = summaries.store_customer_days(_t(spark, data_dir), fresh_path(output_root(spark), "customer_days"))
    if first_day is None and last_day is None:
        return summaries.customer_retention(days)
    return summaries.customer_retention_between(days, *map(dt.date.fromisoformat, (first_day, last_day)))


def lane_delay_trend(spark, data_dir):
    return summaries.lane_delay_trend(
        summaries.store_lane_months(_t(spark, data_dir), fresh_path(output_root(spark), "lane_months")))


def problem_route_diagnosis(spark, data_dir, on_time_target=85.0):
    return routes.problem_route_diagnosis(_t(spark, data_dir), on_time_target)
def route_summary(spark, data_dir): return routes.route_summary(_t(spark, data_dir))
def route_summary_dedup(spark, data_dir): return routes.route_summary_dedup(_t(spark, data_dir))
def route_revenue_concentration(spark, data_dir):
    return routes.route_revenue_concentration(_t(spark, data_dir))
def route_revenue_per_mile(spark, data_dir): return routes.route_revenue_per_mile(_t(spark, data_dir))
def route_revenue_pareto(spark, data_dir): return routes.route_revenue_pareto(_t(spark, data_dir))
def delivery_delay_percentiles_by_route(spark, data_dir):
    return routes.delivery_delay_percentiles_by_route(_t(spark, data_dir))


# -- quality, star schema, stored tables ------------------------------------------------------
def data_quality_report(spark, data_dir): return quality.data_quality_report(_t(spark, data_dir))
def date_dimension(spark, data_dir): return star.date_dimension(_t(spark, data_dir))


def _dedupe(spark, data_dir, name, fn) -> DataFrame:
    path = fresh_path(output_root(spark), name)
    result = fn(_t(spark, data_dir), path)
    log.info("%s: %d rows in, %d stored, %d repeats removed", name, result.rows_in,
             result.rows_out, result.removed)
    return spark.read.schema(TABLE_SCHEMAS["trips" if name == "dedupe_trips" else "delivery_events"]).parquet(path)


def dedupe_trips(spark, data_dir): return _dedupe(spark, data_dir, "dedupe_trips", quality.dedupe_trips)
def dedupe_delivery_events(spark, data_dir):
    return _dedupe(spark, data_dir, "dedupe_delivery_events", quality.dedupe_delivery_events)


def load_raw_tables(spark, data_dir):
    return _load_raw_tables(spark, data_dir, fresh_path(output_root(spark), "raw_tables"))


def standardize_codes(spark, data_dir):
    return codes.standardize_codes(_t(spark, data_dir), fresh_path(output_root(spark), "standard_codes"))


def store_tables_by_load(spark, data_dir, database="freight", buckets=None):
    return catalog.store_by_load(_t(spark, data_dir), database, buckets)


def publish_reports(spark, data_dir, database=publish.DATABASE):
    return publish.publish_reports(_t(spark, data_dir), database)


def star_schema_build(spark, data_dir):
    return star.star_schema_build(_t(spark, data_dir), fresh_path(output_root(spark), "star_schema"))


def materialize_monthly_facts(spark, data_dir):
    return materialize.materialize_monthly_facts(_t(spark, data_dir),
                                                 fresh_path(output_root(spark), "monthly_facts"))


# -- streaming ---------------------------------------------------------------------------------
def _refresh_late(spark, data_dir):
    """Late rows refresh the stored monthly facts that ``spark.haulkpi.facts.dir`` names, if it is set."""
    facts = spark.conf.get("spark.haulkpi.facts.dir", None)
    return materialize.late_month_refresher(_t(spark, data_dir), facts) if facts else None


def delivery_daily_buckets_stream(spark, data_dir):
    """Stream the delivery events table into daily buckets; return the current buckets."""
    out = fresh_path(output_root(spark), "delivery_buckets")
    stream = stream_table(spark, data_dir, "delivery_events")
    buckets.run_bucket_stream(stream, buckets.DELIVERY_BUCKETS, out, f"{out}/_checkpoint",
                              on_late=_refresh_late(spark, data_dir))
    return buckets.read_buckets(spark, out, buckets.DELIVERY_BUCKETS)


def cost_daily_buckets_stream(spark, data_dir):
    """Stream fuel purchases and maintenance records into daily cost buckets."""
    out = fresh_path(output_root(spark), "cost_buckets")
    fuel = stream_table(spark, data_dir, "fuel_purchases")
    maint = stream_table(spark, data_dir, "maintenance_records")
    buckets.run_bucket_stream(buckets.cost_rows(fuel, maint), buckets.COST_BUCKETS, out, f"{out}/_checkpoint",
                              on_late=_refresh_late(spark, data_dir))
    return buckets.read_buckets(spark, out, buckets.COST_BUCKETS)


def monthly_kpis_from_buckets(spark, data_dir):
    """Monthly delivery KPIs re-rolled from the daily delivery buckets."""
    return buckets.monthly_kpis_from_buckets(delivery_daily_buckets_stream(spark, data_dir))


JOBS = {name: fn for name, fn in globals().items()
        if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == __name__}
