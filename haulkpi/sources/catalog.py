"""Base tables and reports in Spark's catalog, where reporting tools find them by name.

Every table gets a new folder and the catalog is pointed to it, so a query that still reads
the former rows is not disturbed, and a rerun replaces a table and never adds to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from haulkpi.operators import fresh_path, output_root
from haulkpi.sources.schemas import TABLE_NAMES
from haulkpi.sources.tables import Tables

#: Tables that reports join with each other on load_id.
BY_LOAD = ("loads", "trips", "delivery_events")


def save_table(writer: DataFrameWriter, spark: SparkSession, database: str, name: str) -> DataFrame:
    """Make what ``writer`` holds the table ``name`` of ``database`` and return it as found there."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    writer.mode("overwrite").option("path", fresh_path(f"{output_root(spark)}/{database}", name)).saveAsTable(
        f"`{database}`.`{name}`")
    return spark.table(f"`{database}`.`{name}`")


def store_by_load(t: Tables, database: str, buckets: int | None = None) -> DataFrame:
    """Store the base tables in ``database`` so that joins on load_id need no shuffle.

    Loads, trips and delivery events are cut into the same ``buckets`` by load_id (as many as the session has
    shuffle partitions, unless given) and sorted. Reports over ``Tables.catalog(spark, database)``
    then join them bucket by bucket. Tables joined by truck are stored as they are: reports add them up
    per truck before any shuffle, and a truck with very many rows would make one bucket huge.
    Returns (table_name, bucket_column, buckets, row_count) per table.
    """
    spark, stored = t.spark, []
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    for name in TABLE_NAMES:
        if name in BY_LOAD:
            writer = t[name].repartition(buckets, "load_id").write.bucketBy(buckets, "load_id").sortBy("load_id")
        else:
            writer = t[name].write
        rows = save_table(writer, spark, database, name).count()
        stored.append((name, *(("load_id", buckets) if name in BY_LOAD else (None, None)), rows))
    # one row per table
    return spark.createDataFrame(stored, "table_name string, bucket_column string, buckets int, row_count bigint")
