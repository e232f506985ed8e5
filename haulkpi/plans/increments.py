"""The monthly facts as stored sums that changed rows are added to.

All measures of the three facts come from sums and counts. These are stored once from the
full tables; afterwards the rows that were added or removed bring them up to date, and a
month's facts are worked out from its sums without reading the base tables.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haulkpi.functions import is_delivery, month_index
from haulkpi.operators import union_all
from haulkpi.operators.sums import WEIGHT, StoredSums, add_up, additive_sums
from haulkpi.plans import drivers, executive, fleet
from haulkpi.sources import Tables
from haulkpi.sources.schemas import FACT_TABLES

KEYS = {"fleet_monthly": fleet.MONTH_KEYS, "driver_monthly": drivers.KEYS, "exec_monthly_trend": executive.MONTH}
#: How often a row of the change list came (positive) or went.
CHANGE = "_change"


def _parts(t: Tables, paired: Sequence[DataFrame]) -> dict[str, list[DataFrame]]:
    return {"fleet_monthly": fleet.fleet_parts(t), "exec_monthly_trend": executive._exec_parts(t),
            "driver_monthly": [drivers._trip_part(t), drivers._incident_part(t), *paired]}


def sums_of(t: Tables) -> dict[str, DataFrame]:
    """The sums behind each fact, from the full tables."""
    return {name: additive_sums(parts, KEYS[name]) for name, parts in _parts(t, [drivers._paired_part(t)]).items()}


def _by_weight(before: Tables, changed: Mapping[str, DataFrame]) -> list[tuple[int, Tables]]:
    """(weight, tables) such that each changed row stands in the tables whose weights add up to its change.

    Weights are powers of two, so a row repeated a million times takes 20 tables, not a million rows.
    """
    most = union_all([rows.select(CHANGE) for rows in changed.values()]).agg(F.max(F.abs(CHANGE))).first()[0] or 0

    def rows(name: str, sign: int, bit: int) -> DataFrame:
        if name not in changed:
            return before[name].limit(0)
        times = F.col(CHANGE) * F.lit(sign)
        return changed[name].filter((times > 0) & (F.shiftright(times, bit) % 2 == 1)).drop(CHANGE)

    return [(sign * (1 << bit), Tables(before.spark, {name: rows(name, sign, bit) for name in FACT_TABLES}))
            for sign in (1, -1) for bit in range(int(most).bit_length())]


def _of_loads(t: Tables, load_ids: DataFrame) -> DataFrame:
    """The driver fact's revenue and delivery rows of some loads."""
    names = ("loads", "trips", "delivery_events")
    return drivers._paired_part(t.replace(**{n: t[n].join(load_ids, "load_id", "left_semi") for n in names}))


def changed_sums(before: Tables, today: Tables, changed: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """What each fact's sums change by.

    ``changed`` holds, for each table that differs between ``before`` and ``today``, its distinct
    changed rows and in ``_change`` how often each was added (positive) or removed. A load's revenue
    and deliveries also belong to the drivers of its trips; those pairs are compared between the two
    copies for the loads with a changed row, and for no others.
    """
    weighted: dict[str, list[DataFrame]] = {name: [] for name in KEYS}

    def count(name: str, parts: Sequence[DataFrame], weight: int) -> None:
        weighted[name] += [part.withColumn(WEIGHT, F.lit(weight)) for part in parts]

    for weight, rows in _by_weight(before, changed):
        for name, parts in _parts(rows, []).items():
            count(name, parts, weight)
    served = [changed[n].filter(is_delivery()) if n == "delivery_events" else changed[n]
              for n in ("loads", "trips", "delivery_events") if n in changed]
    if served:
        load_ids = union_all([rows.select("load_id") for rows in served]).distinct()
        count("driver_monthly", [_of_loads(today, load_ids)], 1)
        count("driver_monthly", [_of_loads(before, load_ids)], -1)
    return {name: additive_sums(parts, KEYS[name]) for name, parts in weighted.items()}


def in_months(months: Sequence[tuple]) -> Column:
    """Rows of some (year, month) pairs; a pair with a null stands for rows without a month."""
    numbers = [-1 if None in m else m[0] * 12 + m[1] - 1 for m in months]
    return F.coalesce(month_index("year", "month"), F.lit(-1)).isin(numbers)


def with_changes(stored: DataFrame, change: DataFrame, months: Sequence[tuple], keys: Sequence[str]) -> DataFrame:
    """Stored sums after a change that touches ``months``. Only their rows are shuffled."""
    touched = in_months(months)
    return stored.filter(~touched).unionByName(add_up(stored.filter(touched), change, keys))


def facts_from_sums(sums: Mapping[str, DataFrame], t: Tables) -> dict[str, DataFrame]:
    """The three monthly facts from their sums; of ``t`` only trucks and drivers are read."""
    def measured(name: str, measures) -> DataFrame:
        found = measures(StoredSums(sums[name].schema))
        columns = [e.alias(n) for n, e in found.items()] if isinstance(found, dict) else found
        return sums[name].select(*KEYS[name], *columns)

    return {"fleet_monthly": fleet.fleet_monthly_from_measures(measured("fleet_monthly", fleet.fleet_measures), t.trucks),
            "driver_monthly": drivers.driver_monthly_from_measures(
                measured("driver_monthly", drivers.driver_measures), t.drivers),
            "exec_monthly_trend": executive.exec_monthly_trend_from_measures(
                measured("exec_monthly_trend", executive.exec_measures))}


def read_sums(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {name: spark.read.parquet(f"{folder}/{name}") for name in KEYS}


def write_sums(sums: Mapping[str, DataFrame], folder: str) -> None:
    for name, df in sums.items():
        df.write.mode("errorifexists").parquet(f"{folder}/{name}")
