"""Declared schemas and typed readers for the ten freight tables."""

from haulkpi.sources.schemas import TABLE_NAMES, TABLE_SCHEMAS, DATE_COLUMNS
from haulkpi.sources.tables import Tables, SchemaMismatch

__all__ = ["TABLE_NAMES", "TABLE_SCHEMAS", "DATE_COLUMNS", "Tables", "SchemaMismatch"]
