"""Streaming readers for the freight tables (file sources with declared schemas)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from haulkpi.sources.schemas import TABLE_SCHEMAS


def stream_table(spark: SparkSession, directory: str, name: str, glob: str | None = None,
                 max_files_per_trigger: int = 1000) -> DataFrame:
    """Stream the rows of table ``name`` stored in ``directory`` as ``<name>.parquet``, a file or a folder of files.

    With ``glob``, ``directory`` is a folder of arriving files instead, and ``glob`` selects
    them by name. New files are picked up as they land.
    """
    reader = spark.readStream.schema(TABLE_SCHEMAS[name]).option("maxFilesPerTrigger", int(max_files_per_trigger))
    if glob:
        return reader.option("pathGlobFilter", glob).parquet(directory)
    # A stream reads folders or patterns, not a single file; as a pattern the name stands for either.
    return reader.parquet(f"{directory.rstrip('/')}/{name}[.]parquet")
