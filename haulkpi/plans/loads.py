"""Loads followed through their trips and deliveries, and what each customer's lanes earn.

Trips and delivery events arrive several times when a feed re-sends them; here every
distinct row counts once. Both are reduced to one row per load before they meet the loads,
so a load's revenue is never repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulkpi.functions import count_when, is_delivery, late, month_of, percent, year_of
from haulkpi.operators import stack_aggregate
from haulkpi.sources import Tables

TRUCK_MONTH = ["truck_id", "year", "month"]


def load_lifecycle(t: Tables) -> DataFrame:
    """One row per load from booking over dispatch to delivery.

    Counts and sums are 0 and times null where a load has no trip or delivery; trips and
    events without a load are left out.
    """
    trips = t.trips.distinct().select("load_id", F.lit(1).alias("_trip"), "dispatch_date",
                                      F.col("actual_distance_miles").alias("_miles"))
    deliveries = t.delivery_events.filter(is_delivery()).distinct().select(
        "load_id", F.lit(1).alias("_delivery"), "actual_datetime", late().alias("_late"),
        F.col("detention_minutes").alias("_detention"))
    followed = stack_aggregate([trips, deliveries], ["load_id"], [
        F.count("_trip").alias("trip_count"), F.sum("_miles").alias("total_miles"),
        F.min("dispatch_date").alias("first_dispatch"), F.count("_delivery").alias("delivery_count"),
        F.count("actual_datetime").alias("delivered_count"), count_when(F.col("_late")).alias("late_count"),
        F.max("actual_datetime").alias("last_delivery"), F.sum("_detention").alias("detention_minutes")])
    loads = t.loads.select("load_id", "customer_id", "route_id", "load_date", "revenue")
    count = lambda c: F.coalesce(c, F.lit(0)).cast("long").alias(c)
    total = lambda c: F.coalesce(c, F.lit(0.0)).alias(c)
    return loads.join(followed, "load_id", "left").select(
        *loads.columns, count("trip_count"), total("total_miles"), "first_dispatch", count("delivery_count"),
        count("delivered_count"), count("late_count"), "last_delivery", total("detention_minutes"))


LOAD_LIFECYCLE_SQL = """
WITH t AS (SELECT load_id, count(*) AS n, sum(actual_distance_miles) AS miles, min(dispatch_date) AS first_dispatch
           FROM (SELECT DISTINCT * FROM trips) GROUP BY load_id),
     d AS (SELECT load_id, count(*) AS n, count(actual_datetime) AS done,
             count(*) FILTER (WHERE actual_datetime > scheduled_datetime) AS late, max(actual_datetime) AS last_delivery,
             sum(detention_minutes) AS detention
           FROM (SELECT DISTINCT * FROM delivery_events WHERE event_type = 'Delivery') GROUP BY load_id)
SELECT l.load_id, l.customer_id, l.route_id, l.load_date, l.revenue, coalesce(t.n, 0) AS trip_count,
  coalesce(t.miles, 0) AS total_miles, t.first_dispatch, coalesce(d.n, 0) AS delivery_count,
  coalesce(d.done, 0) AS delivered_count, coalesce(d.late, 0) AS late_count, d.last_delivery,
  coalesce(d.detention, 0) AS detention_minutes
FROM loads l LEFT JOIN t ON t.load_id = l.load_id LEFT JOIN d ON d.load_id = l.load_id
"""


def _trip_costs(t: Tables) -> DataFrame:
    """(load_id, _fuel, _maintenance): each trip's share of its truck's costs in the month.

    The share follows the miles driven, so a truck-month's costs per mile are worked out first
    (one small row per truck and month) and joined to its trips.
    """
    def dated(df: DataFrame, date: str) -> DataFrame:
        df = df.filter(F.col("truck_id").isNotNull() & F.col(date).isNotNull())
        return df.withColumns({"year": year_of(date), "month": month_of(date)})
    trips = dated(t.trips.distinct(), "dispatch_date").select(
        "load_id", *TRUCK_MONTH, F.greatest(F.coalesce("actual_distance_miles", F.lit(0.0)), F.lit(0.0)).alias("_miles"))
    trips = trips.filter(F.col("_miles") > 0)
    fuel = dated(t.fuel_purchases, "purchase_date").select(*TRUCK_MONTH, F.col("total_cost").alias("_fuel"))
    shop = dated(t.maintenance_records, "maintenance_date").select(*TRUCK_MONTH, F.col("total_cost").alias("_shop"))
    driven = trips.select(*TRUCK_MONTH, "_miles")
    rates = stack_aggregate([driven, fuel, shop], TRUCK_MONTH, [
        F.sum("_miles").alias("_driven"), F.coalesce(F.sum("_fuel"), F.lit(0.0)).alias("_fuel"),
        F.coalesce(F.sum("_shop"), F.lit(0.0)).alias("_shop")]).filter(F.col("_driven") > 0)
    part = F.col("_miles") / F.col("_driven")
    return trips.join(rates, TRUCK_MONTH, "inner").select(
        "load_id", (F.col("_fuel") * part).alias("_fuel"), (F.col("_shop") * part).alias("_shop"))


def customer_route_profitability(t: Tables) -> DataFrame:
    """Revenue, fuel and maintenance cost and gross profit per customer and lane.

    A truck's costs of a month are shared among its trips of that month by miles, and a load
    bears the costs of its trips. Costs of a truck-month without miles stay unallocated. Loads
    without a customer or lane form rows of their own.
    """
    costs = _trip_costs(t).groupBy("load_id").agg(F.sum("_fuel").alias("_fuel"), F.sum("_shop").alias("_shop"))
    zero = F.lit(0.0)
    lanes = t.loads.select("load_id", "customer_id", "route_id", "revenue").join(costs, "load_id", "left").groupBy(
        "customer_id", "route_id").agg(
        F.count(F.lit(1)).alias("total_loads"), F.coalesce(F.sum("revenue"), zero).alias("total_revenue"),
        F.coalesce(F.sum("_fuel"), zero).alias("fuel_cost"), F.coalesce(F.sum("_shop"), zero).alias("maintenance_cost"))
    profit = F.col("total_revenue") - F.col("fuel_cost") - F.col("maintenance_cost")
    return lanes.select("*", profit.alias("gross_profit"), percent(profit, "total_revenue", None).alias("gross_margin_pct"))


CUSTOMER_ROUTE_PROFITABILITY_SQL = """
WITH t AS (SELECT load_id, truck_id, date_trunc('month', dispatch_date) AS m,
             greatest(coalesce(actual_distance_miles, 0), 0) AS miles
           FROM (SELECT DISTINCT * FROM trips) WHERE truck_id IS NOT NULL AND dispatch_date IS NOT NULL),
     f AS (SELECT truck_id, date_trunc('month', purchase_date) AS m, sum(total_cost) AS c FROM fuel_purchases GROUP BY ALL),
     s AS (SELECT truck_id, date_trunc('month', maintenance_date) AS m, sum(total_cost) AS c FROM maintenance_records GROUP BY ALL),
     w AS (SELECT *, miles / nullif(sum(miles) OVER (PARTITION BY truck_id, m), 0) AS part FROM t),
     c AS (SELECT w.load_id, sum(f.c * part) AS fuel, sum(s.c * part) AS shop
           FROM w LEFT JOIN f ON f.truck_id = w.truck_id AND f.m = w.m LEFT JOIN s ON s.truck_id = w.truck_id AND s.m = w.m
           GROUP BY w.load_id),
     g AS (SELECT customer_id, route_id, count(*) AS total_loads, coalesce(sum(revenue), 0) AS total_revenue,
             coalesce(sum(fuel), 0) AS fuel_cost, coalesce(sum(shop), 0) AS maintenance_cost
           FROM loads l LEFT JOIN c ON c.load_id = l.load_id GROUP BY customer_id, route_id)
SELECT *, total_revenue - fuel_cost - maintenance_cost AS gross_profit,
  100 * (total_revenue - fuel_cost - maintenance_cost) / nullif(total_revenue, 0) AS gross_margin_pct FROM g
"""
