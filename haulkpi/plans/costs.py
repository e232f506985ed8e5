"""What trucks earn and why fuel costs what it does. Re-sent trips count once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulkpi.functions import month_index, month_of, ratio, year_of
from haulkpi.operators import materialize, stack_aggregate
from haulkpi.sources import Tables


def truck_profitability(t: Tables) -> DataFrame:
    """Revenue each fleet truck hauled against its fuel, maintenance and claims.

    A load's revenue is shared equally among all its trips. Trips are counted per load and truck before
    they meet the loads, so a load with very many trips is a few rows.
    """
    trips = t.trips.distinct().groupBy("load_id", "truck_id").agg(
        F.count(F.lit(1)).alias("_trips"), F.sum("actual_distance_miles").alias("_miles"))
    per_load = trips.groupBy("load_id").agg(F.sum("_trips").alias("_of_load"))
    paid = t.loads.select("load_id", "revenue").join(per_load, "load_id").select(
        "load_id", (F.col("revenue") / F.col("_of_load")).alias("_share"))
    hauled = paid.join(trips, "load_id").select("truck_id", (F.col("_share") * F.col("_trips")).alias("_revenue"))
    costs = [t[table].select("truck_id", F.col(column).alias(name)) for table, column, name in (
        ("fuel_purchases", "total_cost", "_fuel"), ("maintenance_records", "total_cost", "_maintenance"),
        ("safety_incidents", "claim_amount", "_claims"))]
    by_truck = stack_aggregate([trips.select("truck_id", "_trips", "_miles"), hauled, *costs], ["truck_id"], [
        F.sum(c).alias(c) for c in ("_trips", "_miles", "_revenue", "_fuel", "_maintenance", "_claims")])
    amount = lambda c, name: F.coalesce(c, F.lit(0.0)).alias(name)
    out = t.trucks.select("truck_id", "status", "model_year").join(by_truck, "truck_id", "left").select(
        "truck_id", "status", "model_year", F.coalesce("_trips", F.lit(0)).cast("long").alias("total_trips"),
        amount("_miles", "total_miles"), amount("_revenue", "hauled_revenue"), amount("_fuel", "fuel_cost"),
        amount("_maintenance", "maintenance_cost"), amount("_claims", "claim_amount"))
    profit = F.col("hauled_revenue") - F.col("fuel_cost") - F.col("maintenance_cost")
    return out.select("*", profit.alias("gross_profit"), (profit - F.col("claim_amount")).alias("profit_after_claims"),
                      ratio(profit, "total_miles").alias("gross_profit_per_mile"))


TRUCK_PROFITABILITY_SQL = """
WITH t AS (SELECT DISTINCT * FROM trips),
     s AS (SELECT t.truck_id, t.actual_distance_miles AS miles,
             (SELECT sum(revenue) FROM loads l WHERE l.load_id = t.load_id) / count(*) OVER (PARTITION BY t.load_id) AS share FROM t)
SELECT *, gross_profit - claim_amount AS profit_after_claims, gross_profit / nullif(total_miles, 0) AS gross_profit_per_mile
FROM (SELECT *, hauled_revenue - fuel_cost - maintenance_cost AS gross_profit FROM (
  SELECT truck_id, status, model_year, (SELECT count(*) FROM s WHERE s.truck_id = k.truck_id) AS total_trips,
    coalesce((SELECT sum(miles) FROM s WHERE s.truck_id = k.truck_id), 0) AS total_miles,
    coalesce((SELECT sum(share) FROM s WHERE s.truck_id = k.truck_id), 0) AS hauled_revenue,
    coalesce((SELECT sum(total_cost) FROM fuel_purchases f WHERE f.truck_id = k.truck_id), 0) AS fuel_cost,
    coalesce((SELECT sum(total_cost) FROM maintenance_records m WHERE m.truck_id = k.truck_id), 0) AS maintenance_cost,
    coalesce((SELECT sum(claim_amount) FROM safety_incidents i WHERE i.truck_id = k.truck_id), 0) AS claim_amount
  FROM trucks k))
"""


def fuel_cost_variance(t: Tables) -> DataFrame:
    """Each month's change in fuel cost, split into distance, consumption and price.

    The effects add up to the change; they are null where the calendar month before has no purchase
    or a ratio is unknown. The months are stored once and read for both sides of the comparison.
    """
    fuel = t.fuel_purchases.dropna(subset=["purchase_date", "fuel_in_liter", "total_cost"]).select(
        year_of("purchase_date").alias("year"), month_of("purchase_date").alias("month"),
        F.col("total_cost").alias("_cost"), F.col("fuel_in_liter").alias("_liters"))
    trips = t.trips.filter(F.col("dispatch_date").isNotNull()).distinct().select(
        year_of("dispatch_date").alias("year"), month_of("dispatch_date").alias("month"),
        F.col("actual_distance_miles").alias("_miles"))
    months = stack_aggregate([fuel, trips], ["year", "month"], [
        F.sum("_cost").alias("fuel_cost"), F.sum("_liters").alias("liters"),
        F.coalesce(F.sum("_miles"), F.lit(0.0)).alias("miles")]).filter(F.col("fuel_cost").isNotNull())
    now = materialize(months.select("*", ratio("fuel_cost", "liters").alias("price_per_liter"),
                                    ratio("liters", "miles").alias("liters_per_mile")))
    number = month_index("year", "month")
    before = now.select((number + 1).alias("_number"), F.col("miles").alias("_miles0"),
                        F.col("price_per_liter").alias("_price0"), F.col("liters_per_mile").alias("_use0"))
    both = now.withColumn("_number", number).join(before, "_number", "left")
    use, price = F.col("liters_per_mile"), F.col("price_per_liter")
    known = use.isNotNull() & price.isNotNull() & F.col("_use0").isNotNull() & F.col("_price0").isNotNull()
    effects = {"distance_effect": (F.col("miles") - F.col("_miles0")) * F.col("_use0") * F.col("_price0"),
               "consumption_effect": F.col("miles") * (use - F.col("_use0")) * F.col("_price0"),
               "price_effect": F.col("liters") * (price - F.col("_price0"))}
    return both.select(*now.columns, *[F.when(known, e).alias(name) for name, e in effects.items()])


FUEL_COST_VARIANCE_SQL = """
WITH f AS (SELECT CAST(date_trunc('month', purchase_date) AS DATE) AS m, sum(total_cost) AS fuel_cost, sum(fuel_in_liter) AS liters
           FROM fuel_purchases WHERE purchase_date IS NOT NULL AND fuel_in_liter IS NOT NULL AND total_cost IS NOT NULL GROUP BY 1),
     d AS (SELECT CAST(date_trunc('month', dispatch_date) AS DATE) AS m, sum(actual_distance_miles) AS miles
           FROM (SELECT DISTINCT * FROM trips) GROUP BY 1),
     a AS (SELECT f.*, coalesce(miles, 0) AS miles, fuel_cost / nullif(liters, 0) AS p, liters / nullif(coalesce(miles, 0), 0) AS u
           FROM f LEFT JOIN d USING (m))
SELECT CAST(year(a.m) AS INT) AS year, CAST(month(a.m) AS INT) AS month, a.fuel_cost, a.liters, a.miles,
  a.p AS price_per_liter, a.u AS liters_per_mile,
  CASE WHEN a.u + a.p IS NOT NULL THEN (a.miles - b.miles) * b.u * b.p END AS distance_effect,
  a.miles * (a.u - b.u) * b.p AS consumption_effect,
  CASE WHEN a.u + b.u IS NOT NULL THEN a.liters * (a.p - b.p) END AS price_effect
FROM a LEFT JOIN a b ON b.m + INTERVAL 1 MONTH = a.m
"""
