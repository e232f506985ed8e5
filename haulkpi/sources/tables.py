"""The Tables holder: lazily read, schema-checked freight tables.

``Tables.parquet(spark, directory)`` expects one ``<name>.parquet`` file or
folder per table; ``Tables.csv`` reads ``<name>.csv`` with a header row. Both
use the declared schemas of :mod:`haulkpi.sources.schemas`; nothing is inferred.
A table is read on first access, so a report touching three tables never lists
the other seven.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from haulkpi.sources.schemas import TABLE_NAMES, TABLE_SCHEMAS


class SchemaMismatch(ValueError):
    """A stored table does not carry the declared column names and types."""


def _strip_nullability(schema: T.StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def check_schema(name: str, actual: T.StructType) -> None:
    """Raise SchemaMismatch unless ``actual`` has the declared names and types in order."""
    expected = _strip_nullability(TABLE_SCHEMAS[name])
    found = _strip_nullability(actual)
    if expected != found:
        raise SchemaMismatch(f"{name}: expected columns {expected}, found {found}")


class Tables:
    """Named access to the freight tables as DataFrames.

    Frames can also be supplied directly (``Tables(spark, {"loads": df, ...})``),
    which is how tests and incremental jobs hand in restricted or changed rows.
    """

    def __init__(self, spark: SparkSession, frames: Mapping[str, DataFrame] | None = None,
                 loader=None, source: str | None = None):
        self.spark = spark
        #: Where the tables come from, if that is one place.
        self.source = source
        self._frames: dict[str, DataFrame] = dict(frames or {})
        self._loader = loader

    # -- constructors -------------------------------------------------------
    @classmethod
    def parquet(cls, spark: SparkSession, directory: str, verify: bool = False) -> "Tables":
        """Tables stored as ``<directory>/<name>.parquet``.

        With ``verify`` the file footers are read and compared with the declared
        schema before any report runs (the loader job does this).
        """
        def load(name: str) -> DataFrame:
            path = f"{directory.rstrip('/')}/{name}.parquet"
            if verify:
                check_schema(name, spark.read.parquet(path).schema)
            return spark.read.schema(TABLE_SCHEMAS[name]).parquet(path)
        return cls(spark, loader=load, source=directory.rstrip("/"))

    @classmethod
    def csv(cls, spark: SparkSession, directory: str) -> "Tables":
        """Tables stored as ``<directory>/<name>.csv`` with a header row.

        The header must name the declared columns (``enforceSchema=false``) and a
        value that does not parse as its declared type fails the read.
        """
        def load(name: str) -> DataFrame:
            path = f"{directory.rstrip('/')}/{name}.csv"
            return (spark.read.schema(TABLE_SCHEMAS[name])
                    .option("header", "true")
                    .option("enforceSchema", "false")
                    .option("mode", "FAILFAST")
                    .csv(path))
        return cls(spark, loader=load)

    @classmethod
    def catalog(cls, spark: SparkSession, database: str) -> "Tables":
        """Tables of a database in Spark's catalog; one with other columns than declared raises SchemaMismatch."""
        def load(name: str) -> DataFrame:
            table = spark.table(f"`{database}`.`{name}`")
            check_schema(name, table.schema)
            return table
        return cls(spark, loader=load)

    # -- access -------------------------------------------------------------
    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self._loader is None or name not in TABLE_NAMES:
                raise KeyError(name)
            self._frames[name] = self._loader(name)
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in TABLE_NAMES:
            raise AttributeError(name)
        return self[name]

    def replace(self, **frames: DataFrame) -> "Tables":
        """A copy with some tables swapped for other frames (e.g. restricted rows)."""
        merged = {n: self[n] for n in self.names_loaded()}
        merged.update(frames)
        return Tables(self.spark, merged, loader=self._loader, source=self.source)

    def names_loaded(self) -> Iterable[str]:
        return list(self._frames)
