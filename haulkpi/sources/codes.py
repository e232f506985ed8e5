"""Booking and event codes as people write them: ``delivery``, ``SPOT `` and the like.

Reports compare codes exactly. Many databases don't: case and blanks at the end are the same to
them. Here such spellings are found with a Spark collation and brought to the standard code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulkpi.sources.tables import Tables

STANDARD_CODES = {("loads", "booking_type"): ("Spot", "Contract", "Dedicated"),
                  ("delivery_events", "event_type"): ("Delivery",)}
#: Neither case nor blanks at the end tell texts apart.
COLLATION = "UTF8_LCASE_RTRIM"


def standard_code(column: str, codes: tuple[str, ...]) -> Column:
    """The standard code that ``column`` equals but for case and blanks at its end, else the value as it is."""
    written = F.collate(column, COLLATION)
    return F.coalesce(*[F.when(written == F.collate(F.lit(code), COLLATION), F.lit(code)) for code in codes], F.col(column))


def with_standard_codes(t: Tables) -> Tables:
    """``t`` with every known code in its standard spelling. All rows and other columns stay as they are."""
    return t.replace(**{table: t[table].withColumn(column, standard_code(column, codes))
                        for (table, column), codes in STANDARD_CODES.items()})


def standardize_codes(t: Tables, out_dir: str) -> DataFrame:
    """Store loads and delivery events with standard codes under the new folder ``out_dir``.

    Returns (table_name, column_name, stored_value, standard_value, row_count) for each spelling found.
    The stored tables are ``<table>.parquet``: put them in place of the given ones to run reports on them.
    """
    found = []
    for (table, column), codes in STANDARD_CODES.items():
        with_standard_codes(t)[table].write.mode("errorifexists").parquet(f"{out_dir.rstrip('/')}/{table}.parquet")
        spellings = t[table].groupBy(column).agg(F.count(F.lit(1)).alias("row_count"))
        found.append(spellings.select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                                      F.col(column).alias("stored_value"), standard_code(column, codes).alias("standard_value"),
                                      "row_count"))
    return found[0].unionByName(found[1])


STANDARDIZE_CODES_SQL = """
SELECT 'loads' AS table_name, 'booking_type' AS column_name, booking_type AS stored_value,
  CASE lower(rtrim(booking_type, ' ')) WHEN 'spot' THEN 'Spot' WHEN 'contract' THEN 'Contract' WHEN 'dedicated' THEN 'Dedicated'
    ELSE booking_type END AS standard_value, count(*) AS row_count FROM loads GROUP BY booking_type
UNION ALL SELECT 'delivery_events', 'event_type', event_type,
  CASE WHEN lower(rtrim(event_type, ' ')) = 'delivery' THEN 'Delivery' ELSE event_type END, count(*)
FROM delivery_events GROUP BY event_type
"""
