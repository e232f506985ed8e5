"""Lane (route) reports: revenue concentration, revenue per mile, service and delays.

Delivery events are first reduced to one row per load (counts of deliveries,
on-time and late), so the load-level join moves at most one event row per
load; the route dimension joins the per-route aggregate at the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulkpi.functions import (
    count_rows, count_when, is_delivery, late, minutes_between, on_time, percent, ratio, rounded,
)
from haulkpi.operators import materialize
from haulkpi.plans.customers import _pareto, _pareto_sql
from haulkpi.plans.drivers import driver_on_time
from haulkpi.plans.sqltext import r
from haulkpi.sources import Tables

ROUTE_COLS = ["route_id", "origin_city", "origin_state", "destination_city", "destination_state"]


def _load_delivery_counts(t: Tables) -> DataFrame:
    """Per load: delivery rows, on-time and late deliveries (event type exactly 'Delivery')."""
    return t.delivery_events.filter(is_delivery()).groupBy("load_id").agg(
        count_rows().alias("_ev"), count_when(on_time()).alias("_on"), count_when(late()).alias("_late"))


def route_summary(t: Tables) -> DataFrame:
    """Per route (routes without loads kept): loads, revenue and delivery service, counted
    over load x delivery-event rows (the dashboard convention).

    A load repeats once per delivery row (at least once), so its revenue counts
    that many times and on-time % divides by those rows.
    """
    loads = t.loads.filter(F.col("route_id").isNotNull()).select("load_id", "route_id", "revenue")
    per_load = loads.join(_load_delivery_counts(t), "load_id", "left")
    rows = F.greatest(F.coalesce("_ev", F.lit(0)), F.lit(1))
    agg = per_load.groupBy("route_id").agg(
        F.sum(rows).alias("_rows"),
        F.sum(F.col("revenue") * rows).alias("total_revenue"),
        F.sum(F.when(F.col("revenue").isNotNull(), rows)).alias("_rev_rows"),
        F.sum("_on").alias("_on"), F.sum("_late").alias("_late"))
    out = t.routes.select(*ROUTE_COLS).join(agg, "route_id", "left")
    zero = F.lit(0).cast("long")
    total_loads = F.coalesce(F.col("_rows"), zero)
    return out.select(
        *ROUTE_COLS, total_loads.alias("total_loads"), "total_revenue",
        ratio("total_revenue", "_rev_rows").alias("avg_revenue_per_load"),
        F.coalesce(F.col("_on"), zero).alias("on_time_deliveries"),
        F.coalesce(F.col("_late"), zero).alias("late_deliveries"),
        percent(F.coalesce(F.col("_on"), zero), total_loads).alias("on_time_pct"))


ROUTE_SUMMARY_SQL = f"""
SELECT r.route_id, r.origin_city, r.origin_state, r.destination_city, r.destination_state,
  count(l.load_id) AS total_loads, sum(l.revenue) AS total_revenue, avg(l.revenue) AS avg_revenue_per_load,
  count(*) FILTER (WHERE d.actual_datetime <= d.scheduled_datetime) AS on_time_deliveries,
  count(*) FILTER (WHERE d.actual_datetime > d.scheduled_datetime) AS late_deliveries,
  {r('count(*) FILTER (WHERE d.actual_datetime <= d.scheduled_datetime) * 100.0 / nullif(count(l.load_id), 0)')} AS on_time_pct
FROM routes r LEFT JOIN loads l ON l.route_id = r.route_id
LEFT JOIN delivery_events d ON d.load_id = l.load_id AND d.event_type = 'Delivery'
GROUP BY ALL
"""


def route_summary_dedup(t: Tables) -> DataFrame:
    """Per route: loads and revenue counted once per load, deliveries counted per delivery row."""
    loads = t.loads.filter(F.col("route_id").isNotNull()).select("load_id", "route_id", "revenue")
    per_load = loads.join(_load_delivery_counts(t), "load_id", "left")
    agg = per_load.groupBy("route_id").agg(
        count_rows().alias("_loads"), F.sum("revenue").alias("total_revenue"),
        F.avg("revenue").alias("avg_revenue_per_load"), F.sum("_ev").alias("_ev"),
        F.sum("_on").alias("_on"), F.sum("_late").alias("_late"))
    out = t.routes.select(*ROUTE_COLS).join(agg, "route_id", "left")
    zero = F.lit(0).cast("long")
    dl = F.coalesce(F.col("_ev"), zero)
    return out.select(
        *ROUTE_COLS, F.coalesce(F.col("_loads"), zero).alias("total_loads"), "total_revenue",
        "avg_revenue_per_load", dl.alias("deliveries"),
        F.coalesce(F.col("_on"), zero).alias("on_time_deliveries"),
        F.coalesce(F.col("_late"), zero).alias("late_deliveries"),
        percent(F.coalesce(F.col("_on"), zero), dl).alias("on_time_pct"))


ROUTE_SUMMARY_DEDUP_SQL = f"""
WITH lo AS (SELECT route_id, count(*) AS n, sum(revenue) AS rev, avg(revenue) AS av FROM loads GROUP BY route_id),
     dv AS (SELECT l.route_id, count(*) AS n, count(*) FILTER (WHERE d.actual_datetime <= d.scheduled_datetime) AS ot,
              count(*) FILTER (WHERE d.actual_datetime > d.scheduled_datetime) AS lt
            FROM delivery_events d JOIN loads l ON l.load_id = d.load_id WHERE d.event_type = 'Delivery' GROUP BY l.route_id)
SELECT r.route_id, r.origin_city, r.origin_state, r.destination_city, r.destination_state,
  coalesce(lo.n, 0) AS total_loads, lo.rev AS total_revenue, lo.av AS avg_revenue_per_load,
  coalesce(dv.n, 0) AS deliveries, coalesce(dv.ot, 0) AS on_time_deliveries, coalesce(dv.lt, 0) AS late_deliveries,
  {r('coalesce(dv.ot, 0) * 100.0 / nullif(coalesce(dv.n, 0), 0)')} AS on_time_pct
FROM routes r LEFT JOIN lo ON lo.route_id = r.route_id LEFT JOIN dv ON dv.route_id = r.route_id
"""


def route_revenue_concentration(t: Tables) -> DataFrame:
    """Per route_id in loads (null its own row): loads, revenue and mean revenue per load."""
    return t.loads.groupBy("route_id").agg(
        count_rows().alias("total_loads"), F.sum("revenue").alias("total_revenue"),
        rounded(F.avg("revenue")).alias("avg_revenue_per_load"))


ROUTE_REVENUE_CONCENTRATION_SQL = f"""
SELECT route_id, count(*) AS total_loads, sum(revenue) AS total_revenue, {r('avg(revenue)')} AS avg_revenue_per_load
FROM loads GROUP BY route_id
"""


def route_revenue_per_mile(t: Tables) -> DataFrame:
    """Per matched route: revenue per planned mile = revenue / (loads x typical distance)."""
    per = (t.loads.filter(F.col("route_id").isNotNull()).groupBy("route_id")
           .agg(count_rows().alias("total_loads"), F.sum("revenue").alias("total_revenue")))
    out = per.join(t.routes.select("route_id", "typical_distance_miles"), "route_id", "inner")
    return out.select("route_id", "typical_distance_miles", "total_loads", "total_revenue",
                      rounded(ratio("total_revenue", F.col("total_loads") * F.col("typical_distance_miles")), 4)
                      .alias("revenue_per_planned_mile"))


ROUTE_REVENUE_PER_MILE_SQL = f"""
SELECT l.route_id, r.typical_distance_miles, count(*) AS total_loads, sum(l.revenue) AS total_revenue,
  {r('sum(l.revenue) / nullif(count(*) * r.typical_distance_miles, 0)', 4)} AS revenue_per_planned_mile
FROM loads l JOIN routes r ON r.route_id = l.route_id GROUP BY l.route_id, r.typical_distance_miles
"""


def route_revenue_pareto(t: Tables) -> DataFrame:
    """Routes by revenue descending with running revenue and cumulative share of the total."""
    per = (t.loads.filter(F.col("route_id").isNotNull()).groupBy("route_id")
           .agg(F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("route_revenue")))
    return _pareto(per, "route_id", "route_revenue")


ROUTE_REVENUE_PARETO_SQL = _pareto_sql("route_id", "route_revenue")


def delivery_delay_percentiles_by_route(t: Tables, accuracy: int = 10000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of delivery delay (minutes) per route."""
    d = t.delivery_events.filter(is_delivery() & F.col("actual_datetime").isNotNull()
                                 & F.col("scheduled_datetime").isNotNull())
    d = d.select("load_id", minutes_between("scheduled_datetime", "actual_datetime").alias("_delay"))
    matched = d.join(t.loads.filter(F.col("route_id").isNotNull()).select("load_id", "route_id"),
                     "load_id", "inner")
    agg = matched.groupBy("route_id").agg(
        count_rows().alias("deliveries"),
        F.percentile_approx("_delay", [0.5, 0.9, 0.99], int(accuracy)).alias("_p"))
    return agg.select("route_id", "deliveries", F.col("_p")[0].alias("p50_delay"),
                      F.col("_p")[1].alias("p90_delay"), F.col("_p")[2].alias("p99_delay"))


def problem_route_diagnosis(t: Tables, on_time_target: float = 85.0) -> DataFrame:
    """For every lane below the on-time target: its distance, speed, truck age and drivers.

    Trips (each distinct row once) of these lanes are reduced to one row per lane, truck and
    driver before the truck's age and the driver's own on-time rate are looked up. A trip that
    lacks a value is left out of that mean only.
    """
    lanes = materialize(route_summary_dedup(t).filter(F.col("on_time_pct") < float(on_time_target))
                        .select("route_id", "deliveries", "on_time_pct"))
    loads = t.loads.select("load_id", "route_id").join(lanes.select("route_id"), "route_id", "left_semi")
    timed = F.col("actual_distance_miles").isNotNull() & F.col("actual_duration_hours").isNotNull()
    trips = t.trips.distinct().join(loads, "load_id", "inner").groupBy("route_id", "truck_id", "driver_id").agg(
        count_rows().alias("_trips"), F.count("dispatch_date").alias("_dated"), F.sum(F.year("dispatch_date")).alias("_years"),
        F.sum(F.when(timed, F.col("actual_distance_miles"))).alias("_miles"),
        F.sum(F.when(timed, F.col("actual_duration_hours"))).alias("_hours"))
    trucks = t.trucks.select("truck_id", F.year("acquisition_date").alias("_bought"))
    rates = driver_on_time(t).select("driver_id", percent("on_time_deliveries", "total_deliveries", None).alias("_rate"))
    bought, rate = F.col("_bought"), F.col("_rate")
    suspects = trips.join(trucks, "truck_id", "left").join(rates, "driver_id", "left").groupBy("route_id").agg(
        ratio(F.sum("_miles"), F.sum("_hours")).alias("avg_speed_mph"),
        ratio(F.sum(F.col("_years") - F.col("_dated") * bought), F.sum(F.when(bought.isNotNull(), F.col("_dated"))))
        .alias("avg_truck_age"),
        ratio(F.sum(rate * F.col("_trips")), F.sum(F.when(rate.isNotNull(), F.col("_trips"))))
        .alias("avg_driver_on_time_pct"))
    distance = t.routes.select("route_id", "typical_distance_miles")
    return lanes.join(distance, "route_id", "left").join(suspects, "route_id", "left").select(
        "route_id", "deliveries", "on_time_pct", "typical_distance_miles", "avg_speed_mph", "avg_truck_age",
        "avg_driver_on_time_pct")


PROBLEM_ROUTE_DIAGNOSIS_SQL = f"""
WITH s AS ({ROUTE_SUMMARY_DEDUP_SQL}),
     o AS (SELECT t.driver_id, 100.0 * count(*) FILTER (WHERE e.actual_datetime <= e.scheduled_datetime) / count(*) AS rate
           FROM delivery_events e JOIN trips t ON t.load_id = e.load_id WHERE e.event_type = 'Delivery' GROUP BY t.driver_id),
     x AS (SELECT l.route_id,
             sum(CASE WHEN actual_duration_hours IS NOT NULL THEN actual_distance_miles END)
               / nullif(sum(CASE WHEN actual_distance_miles IS NOT NULL THEN actual_duration_hours END), 0) AS speed,
             avg(year(t.dispatch_date) - year(k.acquisition_date)) AS age, avg(o.rate) AS rate
           FROM (SELECT DISTINCT * FROM trips) t JOIN loads l ON l.load_id = t.load_id
           LEFT JOIN trucks k ON k.truck_id = t.truck_id LEFT JOIN o ON o.driver_id = t.driver_id GROUP BY l.route_id)
SELECT s.route_id, s.deliveries, s.on_time_pct, r.typical_distance_miles, x.speed AS avg_speed_mph,
  x.age AS avg_truck_age, x.rate AS avg_driver_on_time_pct
FROM s JOIN routes r ON r.route_id = s.route_id LEFT JOIN x ON x.route_id = s.route_id WHERE s.on_time_pct < 85
"""


def lane_driver_record(t: Tables) -> DataFrame:
    """Each driver's on-time record on each lane next to the lane's own.

    Distinct deliveries with both times are counted per load first. They count once for every driver
    of the load, however many trips the driver made for it.
    """
    deliveries = t.delivery_events.filter(is_delivery()).dropna(
        subset=["scheduled_datetime", "actual_datetime"]).distinct().groupBy("load_id").agg(
        count_rows().alias("_n"), count_when(on_time()).alias("_on"))
    lanes = t.loads.filter(F.col("route_id").isNotNull()).select("load_id", "route_id").join(deliveries, "load_id")
    crews = t.trips.filter(F.col("driver_id").isNotNull()).select("load_id", "driver_id").distinct()
    own = lanes.join(crews, "load_id").groupBy("route_id", "driver_id").agg(
        F.sum("_n").alias("deliveries"), F.sum("_on").alias("on_time_deliveries"))
    lane = lanes.groupBy("route_id").agg(F.sum("_n").alias("lane_deliveries"), F.sum("_on").alias("_lane_on"))
    return own.join(lane, "route_id").select(
        "route_id", "driver_id", "deliveries", "on_time_deliveries",
        percent("on_time_deliveries", "deliveries", None).alias("on_time_pct"), "lane_deliveries",
        percent("_lane_on", "lane_deliveries", None).alias("lane_on_time_pct"))


LANE_DRIVER_RECORD_SQL = """
WITH d AS (SELECT l.route_id, e.load_id, CAST(e.actual_datetime <= e.scheduled_datetime AS INT) AS ok
           FROM (SELECT DISTINCT * FROM delivery_events) e JOIN loads l ON l.load_id = e.load_id
           WHERE e.event_type = 'Delivery' AND l.route_id IS NOT NULL
             AND e.actual_datetime IS NOT NULL AND e.scheduled_datetime IS NOT NULL),
     lane AS (SELECT route_id, count(*) AS n, 100.0 * avg(ok) AS pct FROM d GROUP BY route_id)
SELECT d.route_id, c.driver_id, count(*) AS deliveries, CAST(sum(ok) AS BIGINT) AS on_time_deliveries,
  100.0 * avg(ok) AS on_time_pct, any_value(lane.n) AS lane_deliveries, any_value(lane.pct) AS lane_on_time_pct
FROM d JOIN (SELECT DISTINCT load_id, driver_id FROM trips WHERE driver_id IS NOT NULL) c ON c.load_id = d.load_id
JOIN lane ON lane.route_id = d.route_id GROUP BY d.route_id, c.driver_id
"""
