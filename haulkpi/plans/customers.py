"""Customer reports: revenue ranking, share, realization, booking mix, service and segments.

One customer books about a tenth of all loads. Every per-customer report
aggregates with map-side partial aggregation before its shuffle, so the hot
customer arrives at its reducer as one pre-aggregated row per map task; joins
to the customer dimension happen after loads are reduced to per-customer (or
per customer x booking type) rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulkpi.functions import (
    count_rows, count_when, is_delivery, late, month_of, on_time, percent, ratio, rounded, year_of,
)
from haulkpi.operators import materialize, ordered_rank, stack_aggregate, top_k, with_totals
from haulkpi.plans.sqltext import r, ym
from haulkpi.sources import Tables


def _customer_revenue(t: Tables) -> DataFrame:
    """Per non-null customer: revenue with null read as 0, loads, mean revenue."""
    loads = t.loads.filter(F.col("customer_id").isNotNull())
    return loads.groupBy("customer_id").agg(
        count_rows().alias("total_loads"),
        F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("total_revenue"),
        rounded(F.avg("revenue")).alias("avg_revenue_per_load"))


def top_customers(t: Tables, k: int = 10) -> DataFrame:
    """The ``k`` customers with most revenue (ties by id), numbered 1..k."""
    ranked = top_k(_customer_revenue(t), [F.col("total_revenue").desc(), F.col("customer_id").asc()], k)
    return ranked.select(F.col("rank_position").cast("int"), "customer_id", "total_loads",
                         "total_revenue", "avg_revenue_per_load")


def top_customers_sql(k: int = 10) -> str:
    return f"""
WITH c AS (SELECT customer_id, count(*) AS total_loads, coalesce(sum(revenue), 0) AS total_revenue,
             {r('avg(revenue)')} AS avg_revenue_per_load FROM loads WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT CAST(row_number() OVER (ORDER BY total_revenue DESC, customer_id) AS INT) AS rank_position, *
FROM c ORDER BY rank_position LIMIT {int(k)}
"""


def customer_revenue_share(t: Tables) -> DataFrame:
    """Per customer_id (null its own row): revenue and percent of company revenue.

    The company total is the sum of the per-customer sums, a one-row aggregate
    over the grouped result read back as a constant; there is no global window.
    """
    per = t.loads.groupBy("customer_id").agg(F.sum("revenue").alias("customer_revenue"))
    total = per.agg(F.sum("customer_revenue").alias("_total"))
    return with_totals(per, total).select(
        "customer_id", "customer_revenue",
        percent("customer_revenue", "_total").alias("revenue_share_pct"))


CUSTOMER_REVENUE_SHARE_SQL = f"""
WITH c AS (SELECT customer_id, sum(revenue) AS customer_revenue FROM loads GROUP BY customer_id)
SELECT customer_id, customer_revenue,
  {r('customer_revenue * 100.0 / nullif((SELECT sum(revenue) FROM loads), 0)')} AS revenue_share_pct FROM c
"""


def revenue_realization(t: Tables) -> DataFrame:
    """Every customer's actual revenue against its annual potential (customers without loads kept)."""
    actual = (t.loads.filter(F.col("customer_id").isNotNull()).groupBy("customer_id")
              .agg(F.sum("revenue").alias("actual_revenue")))
    out = t.customers.select("customer_id", "customer_name", "annual_revenue_potential").join(
        actual, "customer_id", "left")
    return out.select("customer_id", "customer_name", "annual_revenue_potential", "actual_revenue",
                      percent("actual_revenue", "annual_revenue_potential").alias("revenue_realization_pct"))


REVENUE_REALIZATION_SQL = f"""
SELECT c.customer_id, c.customer_name, c.annual_revenue_potential, a.rev AS actual_revenue,
  {r('a.rev * 100.0 / nullif(c.annual_revenue_potential, 0)')} AS revenue_realization_pct
FROM customers c LEFT JOIN (SELECT customer_id, sum(revenue) AS rev FROM loads GROUP BY customer_id) a
  ON a.customer_id = c.customer_id
"""

# Booking types counted by the mix report, compared exactly as stored.
BOOKING_TYPES = ("Spot", "Contract", "Dedicated")


def booking_mix(t: Tables) -> DataFrame:
    """Per customer_id (null its own row): loads booked exactly as Spot, Contract, Dedicated."""
    return t.loads.groupBy("customer_id").agg(
        *[count_when(F.col("booking_type") == b).alias(f"{b.lower()}_loads") for b in BOOKING_TYPES])


BOOKING_MIX_SQL = """
SELECT customer_id, count(*) FILTER (WHERE booking_type = 'Spot') AS spot_loads,
  count(*) FILTER (WHERE booking_type = 'Contract') AS contract_loads,
  count(*) FILTER (WHERE booking_type = 'Dedicated') AS dedicated_loads
FROM loads GROUP BY customer_id
"""


def _customer_deliveries(t: Tables) -> DataFrame:
    """Delivery rows matched to their load's customer (rows without a load drop out)."""
    return (t.delivery_events.filter(is_delivery())
            .join(t.loads.select("load_id", "customer_id"), "load_id", "inner"))


def customer_late_deliveries(t: Tables) -> DataFrame:
    """Per customer of the matched loads: deliveries, late deliveries and late percent."""
    agg = _customer_deliveries(t).groupBy("customer_id").agg(
        count_rows().alias("total_deliveries"), count_when(late()).alias("late_deliveries"))
    return agg.select("customer_id", "total_deliveries", "late_deliveries",
                      percent("late_deliveries", "total_deliveries").alias("late_delivery_pct"))


CUSTOMER_LATE_DELIVERIES_SQL = f"""
SELECT l.customer_id, count(*) AS total_deliveries,
  count(*) FILTER (WHERE d.actual_datetime > d.scheduled_datetime) AS late_deliveries,
  {r('count(*) FILTER (WHERE d.actual_datetime > d.scheduled_datetime) * 100.0 / count(*)')} AS late_delivery_pct
FROM delivery_events d JOIN loads l ON l.load_id = d.load_id WHERE d.event_type = 'Delivery' GROUP BY l.customer_id
"""


def active_customers_monthly(t: Tables) -> DataFrame:
    """Per load month: distinct customers with a load, revenue and revenue per active customer."""
    loads = t.loads.filter(F.col("load_date").isNotNull())
    agg = loads.groupBy(year_of("load_date").alias("year"), month_of("load_date").alias("month")).agg(
        F.count_distinct("customer_id").alias("active_customers"),
        F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("total_revenue"))
    return agg.select("year", "month", "active_customers", "total_revenue",
                      rounded(ratio("total_revenue", "active_customers")).alias("avg_revenue_per_customer"))


ACTIVE_CUSTOMERS_MONTHLY_SQL = f"""
SELECT {ym('load_date')}, count(DISTINCT customer_id) AS active_customers,
  coalesce(sum(revenue), 0) AS total_revenue,
  {r('coalesce(sum(revenue), 0) / nullif(count(DISTINCT customer_id), 0)')} AS avg_revenue_per_customer
FROM loads WHERE load_date IS NOT NULL GROUP BY ALL
"""


def high_value_low_service(t: Tables) -> DataFrame:
    """Top-revenue-quartile customers whose late rate is worse than the company's.

    The quartile cut is the exact order statistic at position ceil(3n/4) of
    customer revenue ascending, found with the distributed ordered rank; the
    company late rate is a one-row aggregate over the per-customer counts.
    Per-customer revenue and delivery counts are stored once, since the cut,
    the company rate and the candidates all read them.
    """
    rev = materialize(_customer_revenue(t).select("customer_id",
                                                  F.col("total_revenue").alias("customer_revenue")))
    ranked = ordered_rank(rev, [F.col("customer_revenue").asc(), F.col("customer_id").asc()],
                          position_col="_pos", group_rows_col="_n")
    cut = ranked.filter(F.col("_pos") == F.floor((F.col("_n") * 3 + 3) / 4)).select(
        F.col("customer_revenue").alias("_cut"))
    late_counts = materialize(_customer_deliveries(t).groupBy("customer_id").agg(
        count_rows().alias("total_deliveries"), count_when(late()).alias("_late")))
    company = late_counts.agg(percent(F.sum("_late"), F.sum("total_deliveries"), None).alias("company_late_pct"))
    cand = with_totals(
        with_totals(rev, cut).filter(F.col("customer_revenue") >= F.col("_cut"))
        .join(late_counts.filter(F.col("customer_id").isNotNull()), "customer_id", "inner"),
        company)
    cand = cand.withColumn("late_delivery_pct", percent("_late", "total_deliveries", None))
    return cand.filter(F.col("late_delivery_pct") > F.col("company_late_pct")).select(
        "customer_id", "customer_revenue", "total_deliveries", "late_delivery_pct", "company_late_pct")


HIGH_VALUE_LOW_SERVICE_SQL = """
WITH rv AS (SELECT customer_id, coalesce(sum(revenue), 0) AS customer_revenue FROM loads
            WHERE customer_id IS NOT NULL GROUP BY customer_id),
     cut AS (SELECT quantile_disc(customer_revenue, 0.75) AS v FROM rv),
     lc AS (SELECT l.customer_id, count(*) AS n,
              count(*) FILTER (WHERE d.actual_datetime > d.scheduled_datetime) AS lt
            FROM delivery_events d JOIN loads l ON l.load_id = d.load_id WHERE d.event_type = 'Delivery'
            GROUP BY l.customer_id),
     co AS (SELECT sum(lt) * 100.0 / sum(n) AS company_late_pct FROM lc)
SELECT rv.customer_id, rv.customer_revenue, lc.n AS total_deliveries, lc.lt * 100.0 / lc.n AS late_delivery_pct,
  co.company_late_pct
FROM rv JOIN lc ON lc.customer_id = rv.customer_id CROSS JOIN cut CROSS JOIN co
WHERE rv.customer_revenue >= cut.v AND lc.lt * 100.0 / lc.n > co.company_late_pct
"""


def customer_dashboard_kpis(t: Tables) -> DataFrame:
    """Headline figures of the customer dashboard over the whole period (one row).

    High-value customers reach the revenue cut of :func:`high_value_low_service`, low-service
    ones have a worse late rate than the company, and those at risk are both. Loads,
    deliveries and the customer list are reduced to one row per customer first, which is stored
    once for the cut, the company's rates and the counts.
    """
    bought = t.loads.groupBy("customer_id").agg(count_rows().alias("_loads"), F.sum("revenue").alias("_revenue"))
    served = _customer_deliveries(t).groupBy("customer_id").agg(
        count_rows().alias("_deliveries"), count_when(on_time()).alias("_on_time"), count_when(late()).alias("_late"))
    listed = t.customers.select("customer_id", F.col("customer_id").isNotNull().alias("_listed"),
                                F.col("annual_revenue_potential").alias("_potential"))
    per = materialize(stack_aggregate([bought, served, listed], ["customer_id"], [
        F.coalesce(F.max("_listed"), F.lit(False)).alias("_listed"),
        *[F.sum(c).alias(c) for c in ("_loads", "_revenue", "_potential", "_deliveries", "_on_time", "_late")]]))
    buyer = F.col("customer_id").isNotNull() & (F.col("_loads") > 0)
    ranked = ordered_rank(per.filter(buyer).select("customer_id", F.coalesce("_revenue", F.lit(0.0)).alias("_value")),
                          [F.col("_value").asc(), F.col("customer_id").asc()], position_col="_pos", group_rows_col="_n")
    cut = ranked.filter(F.col("_pos") == F.floor((F.col("_n") * 3 + 3) / 4)).select(F.col("_value").alias("_cut"))
    company = per.agg(percent(F.sum("_late"), F.sum("_deliveries"), None).alias("late_pct"))
    high = buyer & (F.coalesce("_revenue", F.lit(0.0)) >= F.col("_cut"))
    low = F.col("customer_id").isNotNull() & (percent("_late", "_deliveries", None) > F.col("late_pct"))
    total, active = F.sum("_revenue"), count_when(buyer)
    return with_totals(with_totals(per, cut), company).agg(
        active.alias("active_customers"), total.alias("total_revenue"),
        ratio(total, active).alias("avg_revenue_per_customer"),
        percent(F.sum(F.when(F.col("_listed"), F.col("_revenue"))), F.sum("_potential"), None)
        .alias("revenue_realization_pct"),
        percent(F.sum("_on_time"), F.sum("_deliveries"), None).alias("on_time_pct"),
        percent(F.sum("_late"), F.sum("_deliveries"), None).alias("late_pct"),
        count_when(high).alias("high_value_customers"), count_when(low).alias("low_service_customers"),
        count_when(high & low).alias("at_risk_customers"))


CUSTOMER_DASHBOARD_KPIS_SQL = """
WITH rv AS (SELECT customer_id, coalesce(sum(revenue), 0) AS v FROM loads WHERE customer_id IS NOT NULL GROUP BY customer_id),
     cut AS (SELECT quantile_disc(v, 0.75) AS c FROM rv),
     d AS (SELECT l.customer_id, e.actual_datetime <= e.scheduled_datetime AS ot, e.actual_datetime > e.scheduled_datetime AS lt
           FROM delivery_events e JOIN loads l ON l.load_id = e.load_id WHERE e.event_type = 'Delivery'),
     co AS (SELECT 100.0 * count(*) FILTER (WHERE ot) / nullif(count(*), 0) AS o,
              100.0 * count(*) FILTER (WHERE lt) / nullif(count(*), 0) AS p FROM d),
     lo AS (SELECT customer_id FROM d WHERE customer_id IS NOT NULL GROUP BY customer_id
            HAVING 100.0 * count(*) FILTER (WHERE lt) / count(*) > (SELECT p FROM co)),
     hi AS (SELECT customer_id FROM rv, cut WHERE v >= c)
SELECT (SELECT count(*) FROM rv) AS active_customers, (SELECT sum(revenue) FROM loads) AS total_revenue,
  (SELECT sum(revenue) FROM loads) / (SELECT nullif(count(*), 0) FROM rv) AS avg_revenue_per_customer,
  100 * (SELECT sum(revenue) FROM loads WHERE customer_id IN (SELECT customer_id FROM customers))
    / (SELECT nullif(sum(annual_revenue_potential), 0) FROM customers) AS revenue_realization_pct,
  (SELECT o FROM co) AS on_time_pct, (SELECT p FROM co) AS late_pct,
  (SELECT count(*) FROM hi) AS high_value_customers, (SELECT count(*) FROM lo) AS low_service_customers,
  (SELECT count(*) FROM hi JOIN lo ON lo.customer_id = hi.customer_id) AS at_risk_customers
"""


def _pareto(per_entity: DataFrame, key: str, value: str) -> DataFrame:
    ranked = ordered_rank(per_entity, [F.col(value).desc(), F.col(key).asc()], sum_col=value,
                          position_col="rank_position", running_col="cumulative_revenue",
                          group_total_col="_total")
    return ranked.select("rank_position", key, value, "cumulative_revenue",
                         percent("cumulative_revenue", "_total", None).alias("cumulative_share_pct"))


def customer_revenue_pareto(t: Tables) -> DataFrame:
    """Customers by revenue descending with running revenue and cumulative share of the total."""
    per = (t.loads.filter(F.col("customer_id").isNotNull()).groupBy("customer_id")
           .agg(F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("customer_revenue")))
    return _pareto(per, "customer_id", "customer_revenue")


def _pareto_sql(key: str, value: str) -> str:
    return f"""
WITH c AS (SELECT {key}, coalesce(sum(revenue), 0) AS {value} FROM loads WHERE {key} IS NOT NULL GROUP BY {key}),
     w AS (SELECT row_number() OVER o AS rank_position, {key}, {value}, sum({value}) OVER o AS cumulative_revenue
           FROM c WINDOW o AS (ORDER BY {value} DESC, {key} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT *, cumulative_revenue * 100.0 / nullif((SELECT sum({value}) FROM c), 0) AS cumulative_share_pct FROM w
"""


CUSTOMER_REVENUE_PARETO_SQL = _pareto_sql("customer_id", "customer_revenue")


def customer_monthly_ranking(t: Tables) -> DataFrame:
    """Competition rank of customers by revenue within each load month."""
    loads = t.loads.filter(F.col("load_date").isNotNull() & F.col("customer_id").isNotNull())
    per = loads.groupBy(year_of("load_date").alias("year"), month_of("load_date").alias("month"),
                        "customer_id").agg(
        F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("monthly_revenue"), count_rows().alias("monthly_loads"))
    ranked = ordered_rank(per, [F.col("monthly_revenue").desc(), F.col("customer_id").asc()],
                          group_by=["year", "month"], rank_by="monthly_revenue", position_col=None,
                          rank_col="revenue_rank")
    return ranked.select("year", "month", "customer_id", "monthly_revenue", "monthly_loads",
                         F.col("revenue_rank").cast("int"))


CUSTOMER_MONTHLY_RANKING_SQL = f"""
WITH c AS (SELECT {ym('load_date')}, customer_id, coalesce(sum(revenue), 0) AS monthly_revenue, count(*) AS monthly_loads
           FROM loads WHERE load_date IS NOT NULL AND customer_id IS NOT NULL GROUP BY ALL)
SELECT *, CAST(rank() OVER (PARTITION BY year, month ORDER BY monthly_revenue DESC) AS INT) AS revenue_rank FROM c
"""


def customer_segment_summary(t: Tables) -> DataFrame:
    """Loads and revenue by customer type, freight type and booking type (matched loads only).

    Loads are first reduced to (customer, booking type) rows map-side, so the
    join with the customer dimension never sees the hot customer's raw loads.
    """
    pre = t.loads.filter(F.col("customer_id").isNotNull()).groupBy("customer_id", "booking_type").agg(
        count_rows().alias("_n"), F.sum("revenue").alias("_s"), F.count("revenue").alias("_c"))
    matched = pre.join(t.customers.select("customer_id", "customer_type", "primary_freight_type"),
                       "customer_id", "inner")
    agg = matched.groupBy("customer_type", "primary_freight_type", "booking_type").agg(
        F.sum("_n").alias("total_loads"), F.sum("_s").alias("total_revenue"), F.sum("_c").alias("_c"))
    return agg.select("customer_type", "primary_freight_type", "booking_type",
                      F.col("total_loads").cast("long"), "total_revenue",
                      ratio("total_revenue", "_c").alias("avg_revenue_per_load"))


CUSTOMER_SEGMENT_SUMMARY_SQL = """
SELECT c.customer_type, c.primary_freight_type, l.booking_type, count(*) AS total_loads,
  sum(l.revenue) AS total_revenue, avg(l.revenue) AS avg_revenue_per_load
FROM loads l JOIN customers c ON c.customer_id = l.customer_id GROUP BY ALL
"""


def revenue_percentiles_by_booking_type(t: Tables, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of load revenue per booking type as stored.

    ``percentile_approx`` keeps a fixed-size quantile sketch per group and
    merges sketches map-side; its rank error is at most n / ``accuracy``.
    """
    loads = t.loads.filter(F.col("revenue").isNotNull())
    agg = loads.groupBy("booking_type").agg(
        count_rows().alias("loads"),
        F.percentile_approx("revenue", [0.5, 0.9], int(accuracy)).alias("_p"))
    return agg.select("booking_type", "loads", F.col("_p")[0].alias("p50_revenue"),
                      F.col("_p")[1].alias("p90_revenue"))


TOP_CUSTOMERS_SQL = top_customers_sql(10)


SEGMENT = ["customer_type", "primary_freight_type", "booking_type"]


def segment_revenue_subtotals(t: Tables) -> DataFrame:
    """Loads and revenue for every combination of customer type, freight type and booking type.

    ``level`` names the columns a row is grouped by, so a customer without a type is told apart from a
    subtotal over all types. Loads are summed per customer first, then at all eight levels in one pass.
    """
    booked = t.loads.filter(F.col("customer_id").isNotNull()).groupBy("customer_id", "booking_type").agg(
        count_rows().alias("_loads"), F.sum("revenue").alias("_revenue"))
    segments = booked.join(t.customers.select("customer_id", *SEGMENT[:2]), "customer_id")
    level = F.concat_ws("+", *[F.when(F.grouping(c) == 0, F.lit(c)) for c in SEGMENT])
    # some hundred rows: stored, as the grand total among them is compared with all of them
    totals = materialize(segments.cube(*SEGMENT).agg(
        level.alias("_level"), F.sum("_loads").alias("total_loads"), F.sum("_revenue").alias("total_revenue")).select(
        F.when(F.col("_level") == "", "total").otherwise(F.col("_level")).alias("level"), *SEGMENT, "total_loads", "total_revenue"))
    company = totals.filter(F.col("level") == "total").select(F.col("total_revenue").alias("_company"))
    return with_totals(totals, company).select(
        *totals.columns, percent("total_revenue", "_company", None).alias("revenue_share_pct"))


SEGMENT_REVENUE_SUBTOTALS_SQL = """
WITH m AS (SELECT c.customer_type, c.primary_freight_type, l.booking_type, l.revenue
           FROM loads l JOIN customers c ON c.customer_id = l.customer_id),
     g AS (SELECT customer_type, primary_freight_type, booking_type, count(*) AS total_loads, sum(revenue) AS total_revenue,
             concat_ws('+', CASE WHEN grouping(customer_type) = 0 THEN 'customer_type' END,
               CASE WHEN grouping(primary_freight_type) = 0 THEN 'primary_freight_type' END,
               CASE WHEN grouping(booking_type) = 0 THEN 'booking_type' END) AS level
           FROM m GROUP BY CUBE (customer_type, primary_freight_type, booking_type))
SELECT CASE WHEN level = '' THEN 'total' ELSE level END AS level, customer_type, primary_freight_type, booking_type,
  total_loads, total_revenue, 100.0 * total_revenue / nullif((SELECT sum(revenue) FROM m), 0) AS revenue_share_pct
FROM g WHERE total_loads > 0
"""
