"""Loading the ten source tables into typed stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulkpi.sources.schemas import TABLE_NAMES, TABLE_SCHEMAS
from haulkpi.sources.tables import Tables


def load_raw_tables(spark: SparkSession, source_dir: str, out_dir: str,
                    fmt: str = "parquet") -> DataFrame:
    """Read each table with its declared schema, store it as typed parquet under
    ``out_dir/<name>`` and return (table_name, rows_read, columns_read).

    A missing file or a file whose columns differ from the declared names and
    types fails the job before anything is written. ``rows_read`` is counted on
    the stored table, so it equals what later reports will read.
    """
    if fmt == "parquet":
        source = Tables.parquet(spark, source_dir, verify=True)
    elif fmt == "csv":
        source = Tables.csv(spark, source_dir)
    else:
        raise ValueError(f"unsupported format {fmt!r}")
    frames = {name: source[name] for name in TABLE_NAMES}
    root = out_dir.rstrip("/")
    for name, df in frames.items():
        df.write.mode("errorifexists").parquet(f"{root}/{name}")
    report = None
    for name in TABLE_NAMES:
        stored = spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{root}/{name}")
        row = stored.agg(F.count(F.lit(1)).alias("rows_read")).select(
            F.lit(name).alias("table_name"), "rows_read",
            F.lit(len(TABLE_SCHEMAS[name].fields)).cast("int").alias("columns_read"))
        report = row if report is None else report.unionByName(row)
    return report


def _load_sql() -> str:
    parts = [f"SELECT '{name}' AS table_name, count(*) AS rows_read, "
             f"CAST({len(TABLE_SCHEMAS[name].fields)} AS INT) AS columns_read FROM {name}" for name in TABLE_NAMES]
    return "\nUNION ALL ".join(parts)


# Every row of every table is read and stored.
LOAD_RAW_TABLES_SQL = _load_sql()
