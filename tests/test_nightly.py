"""The nightly job finds changed rows from two copies and brings the stored facts up to date."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from haulkpi.operators.sums import ROWS
from haulkpi.plans import increments, materialize, nightly
from haulkpi.sources import TABLE_SCHEMAS, Tables
from tests.small_company import small_company


def _rows(df):
    return sorted(map(tuple, df.select(*sorted(df.columns)).collect()), key=str)


def _stored(t, facts):
    return {name: _rows(materialize.stored_fact(t, facts, name)) for name in materialize.FACT_NAMES}


def _scratch():
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    return lambda name: os.path.join(root, name)


def test_changes_reach_the_stored_facts_and_a_quiet_night_rebuilds_nothing(spark):
    today, at = small_company(spark), _scratch()
    # made up for the test: load 3 was not booked yet, one fuel bill had no amount, one event came twice
    before = today.replace(
        loads=today.loads.filter("load_id != 3"),
        fuel_purchases=today.fuel_purchases.withColumn("total_cost", F.when(F.col("fuel_purchase_id") != 2, F.col("total_cost"))),
        delivery_events=today.delivery_events.union(today.delivery_events.filter("load_id = 2")))
    nightly.first_night(before, at("facts"), at("night-1"))
    assert _stored(before, at("facts")) == {name: _rows(df) for name, df in materialize.build_facts(before).items()}

    first = nightly.nightly_refresh(at("night-1"), today, at("facts"), at("night-2"))
    assert _rows(first.changes.select("table_name", "year", "month", "added_rows", "removed_rows")) == sorted([
        # (added, month, removed, table, year)
        (1, 2, 0, "loads", 2024), (1, 1, 1, "fuel_purchases", 2024), (0, 1, 1, "delivery_events", 2024)], key=str)
    assert first.refreshed and first.without_deliveries == [(2024, 2)]
    assert _stored(today, at("facts")) == {name: _rows(df) for name, df in materialize.build_facts(today).items()}

    # load 3 brings 400 to February; the bill of 60 and the repeated late delivery belong to January
    restated = nightly.restated_months(at("night-1"), at("night-2"), today)
    assert sorted(map(tuple, restated.collect())) == [
        (2024, 1, "gross_profit", 1200.0, 1140.0, -60.0), (2024, 1, "total_deliveries", 3.0, 2.0, -1.0),
        (2024, 1, "total_fuel_cost", 100.0, 160.0, 60.0), (2024, 2, "gross_profit", -400.0, 0.0, 400.0),
        (2024, 2, "total_loads", 0.0, 1.0, 1.0), (2024, 2, "total_revenue", 0.0, 400.0, 400.0)]

    second = nightly.nightly_refresh(at("night-2"), today, at("facts"), at("night-3"))
    assert not second.refreshed and second.changes.count() == 0
    assert nightly.restated_months(at("night-2"), at("night-3"), today).count() == 0


@pytest.fixture(scope="module")
def odd(spark):
    """The small tables with nulls and repeated rows."""
    from tests.conftest import data_root
    return Tables.parquet(spark, os.path.join(data_root(), "odd"))


def _thinned(t, seed):
    """The same tables with some rows missing, some repeated many times and some amounts changed."""
    amounts = {"loads": "revenue", "trips": "actual_distance_miles", "delivery_events": "detention_minutes",
               "fuel_purchases": "total_cost", "maintenance_records": "labor_cost", "safety_incidents": "claim_amount"}
    frames = {}
    for name, amount in amounts.items():
        columns = t[name].columns
        rows = t[name].withColumn("_h", F.pmod(F.xxhash64(F.lit(seed), *columns), F.lit(60)))
        times = F.when(F.col("_h") == 0, 0).when(F.col("_h") == 1, 6).otherwise(1)
        rows = rows.withColumn("_i", F.explode(F.array_repeat(F.lit(1), times)))
        frames[name] = rows.withColumn(amount, F.when(F.col("_h") == 2, F.lit(0.1)).when(
            F.col("_h") != 3, F.col(amount))).select(*columns)
    return t.replace(**frames)


def test_sums_after_several_nights_equal_those_of_the_full_tables(spark, odd):
    at = _scratch()
    nights = [_thinned(odd, 1), _thinned(odd, 2).replace(loads=odd.loads.limit(0)), odd]
    nightly.first_night(nights[0], at("facts"), at("night-0"))
    for i, t in enumerate(nights[1:], 1):
        nightly.nightly_refresh(at(f"night-{i - 1}"), t, at("facts"), at(f"night-{i}"))
        kept, full = increments.read_sums(spark, at(f"night-{i}/_sums")), increments.sums_of(t)
        for name, sums in full.items():
            assert sums.count() > 0 and _rows(kept[name].select(*sums.columns)) == _rows(sums), (i, name)
    nightly.first_night(odd, at("full"), at("other"))
    assert _stored(odd, at("facts")) == _stored(odd, at("full"))


def test_one_changed_trip_moves_only_its_own_rows(spark, odd):
    at = _scratch()
    nightly.first_night(odd, at("facts"), at("night-1"))
    trip = odd.trips.filter("load_id IS NOT NULL AND driver_id IS NOT NULL AND dispatch_date IS NOT NULL").orderBy("trip_id").first()
    today = odd.replace(trips=odd.trips.filter(F.col("trip_id") != trip.trip_id))
    result = nightly.nightly_refresh(at("night-1"), today, at("facts"), at("night-2"))
    assert {(r.table_name, r.added_rows) for r in result.changes.collect()} == {("trips", 0)}
    old, new = (increments.read_sums(spark, at(f"{n}/_sums")) for n in ("night-1", "night-2"))
    assert old["exec_monthly_trend"].exceptAll(new["exec_monthly_trend"]).count() == 0
    key_and_rows = increments.KEYS["fleet_monthly"] + [ROWS]
    assert old["fleet_monthly"].select(key_and_rows).exceptAll(new["fleet_monthly"].select(key_and_rows)).count() == 1
    days = nightly.changed_days(*(spark.read.parquet(at(f"{n}/_digests")) for n in ("night-1", "night-2")))
    assert days == {"trips": [trip.dispatch_date.date()]}


def test_digests_see_repeats_and_moved_nulls_but_not_order(spark):
    t = small_company(spark)

    def digest(rows):
        return _rows(nightly.day_digests(t.replace(fuel_purchases=spark.createDataFrame(
            rows, TABLE_SCHEMAS["fuel_purchases"])), ["fuel_purchases"]))

    a, b = (1, 1, None, 5.0, None), (2, 1, None, None, 5.0)
    assert digest([a, b, b]) == digest([b, a, b])
    assert len({str(digest(rows)) for rows in ([a, a], [b, b], [a, b], [a], [(1, 1, None, None, 5.0)], [(1, None, None, 5.0, 1.0)])}) == 6
