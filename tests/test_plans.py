"""Physical plan properties: built-in expressions only, filters at the scan, no cross products."""

import os
import re

import pytest

from haulkpi.plans import customers, quality, routes
from haulkpi.sources import Tables
from tests.helpers import make_tables


@pytest.fixture(scope="module")
def t(spark):
    from tests.conftest import data_root
    return Tables.parquet(spark, os.path.join(data_root(), "sf0.001"))


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("build", [
    
    customers.customer_segment_summary, routes.route_summary,
    customers.customer_revenue_share,
])
def test_no_python_udf_and_no_cartesian_product(t, build):
    plan = plan_of(build(t))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct"):
        assert node not in plan, node


@pytest.mark.parametrize("build", [
     customers.high_value_low_service,
    
])
def test_reports_read_each_fact_table_once(spark, t, build):
    """A report that compares rows with a company figure derived from the same facts
    reads those facts once: the shared rows are stored or the shuffle is reused."""
    from collections import Counter

    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = plan_of(build(t))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)
    scans = Counter(re.findall(r"FileScan parquet .*?/([a-z_]+)\.parquet", plan))
    facts = ("trips", "loads", "delivery_events", "fuel_purchases", "maintenance_records", "safety_incidents")
    assert all(scans[f] <= 1 for f in facts), scans


def test_quality_report_groups_each_table_by_all_columns_once(spark, t):
    groupings = []
    materialized = quality.materialize

    def watch(df):
        groupings.append(plan_of(df))
        return materialized(df)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(quality, "materialize", watch)
        ids = plan_of(quality.data_quality_report(t))
    assert len(groupings) == 1 and groupings[0].count("Exchange hashpartitioning(trip_id") == 1
    assert groupings[0].count("FileScan") == 10 and "hashpartitioning(trip_id" not in ids


@pytest.mark.parametrize("rows", [40, 400])
def test_quality_report_deals_ids_to_more_tasks_as_tables_grow(spark, monkeypatch, rows):
    monkeypatch.setattr(quality, "ROWS_PER_TASK", 20)
    t = make_tables(spark, loads=[{"load_id": i} for i in range(rows)], trips=[{"trip_id": 1, "load_id": rows}])
    report = quality.data_quality_report(t)
    assert f"hashpartitioning(_check, _id, {1 + (rows + 1) // 20}), REPARTITION_BY_NUM" in re.sub(r"#\d+L?", "", plan_of(report))
    found = {(r.table_name, r.check_name, r.column_name): r.violations for r in report.collect()}
    assert found["trips", "orphan_id", "load_id"] == 1 and found["loads", "repeated_id", "load_id"] == 0
