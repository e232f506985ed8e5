"""Codes in any spelling, base tables and reports in the catalog."""

import os
import tempfile

import pytest

from haulkpi.plans import customers
from haulkpi.sources import SchemaMismatch, Tables
from haulkpi.sources.catalog import save_table, store_by_load
from haulkpi.sources.codes import STANDARDIZE_CODES_SQL, standardize_codes
from tests.compare import assert_same_rows
from tests.small_company import small_company


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_stored_codes_stay_as_they_are_the_second_time(spark):
    from tests.conftest import data_root
    folder, out = os.path.join(data_root(), "odd"), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    t = Tables.parquet(spark, folder)
    assert_same_rows(standardize_codes(t, f"{out}/once"), STANDARDIZE_CODES_SQL, folder)
    again = standardize_codes(Tables.parquet(spark, f"{out}/once"), f"{out}/twice").collect()
    assert again and all(r.stored_value == r.standard_value for r in again)
    assert sum(r.row_count for r in again) == t.loads.count() + t.delivery_events.count()


def test_catalog_tables_must_have_the_declared_columns(spark):
    save_table(small_company(spark).loads.drop("revenue").write, spark, "wrong_columns", "loads")
    with pytest.raises(SchemaMismatch):
        Tables.catalog(spark, "wrong_columns").loads
