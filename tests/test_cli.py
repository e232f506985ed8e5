"""The command line runs a report over a data folder."""

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from haulkpi.__main__ import main


def test_cli_writes_a_report(spark, sf_tiny):
    out = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "monthly_revenue_trend")
    assert main(["monthly_revenue_trend", sf_tiny, "--out", out]) == 0
    assert SparkSession.getActiveSession().read.parquet(out).count() > 0


def test_cli_passes_parameters_to_the_report(spark, sf_tiny):
    out = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "slice")
    assert main(["fleet_monthly_slice", sf_tiny, "year=2023", "month_from=2", "month_to=2", "--out", out]) == 0
    months = SparkSession.getActiveSession().read.parquet(out).select("year", "month").distinct().collect()
    assert [tuple(m) for m in months] == [(2023, 2)]


def test_cli_names_the_parameters_a_report_takes(sf_tiny, capsys):
    with pytest.raises(SystemExit):
        main(["top_customers", sf_tiny, "year=2023"])
    assert "it takes k" in capsys.readouterr().err
