"""Data quality: rule violation counts per table, and removal of re-sent rows.

Each table is grouped by all its columns once, for repeated rows and nulls. Everything about
ids comes from narrow groupings of all tables together: a row for each id and check, with
how often the id occurs and whether its dimension has it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulkpi.functions import count_rows
from haulkpi.operators import materialize, union_all
from haulkpi.sources import TABLE_NAMES, Tables
from haulkpi.sources.schemas import FOREIGN_KEYS

# Tables whose rows carry no id of their own: no repeated-id check.
NO_ID_TABLES = ("delivery_events",)
#: Rows of the tables for each task that groups their ids.
ROWS_PER_TASK = 500_000


def _row_checks(name: str, df: DataFrame) -> DataFrame:
    """null_value for every column and repeated_row, from the distinct rows and how often each occurs."""
    totals = df.groupBy(*df.columns).agg(count_rows().alias("_c")).agg(
        F.coalesce(F.sum("_c"), F.lit(0)).alias("_rows"), count_rows().alias("_distinct"),
        *[F.coalesce(F.sum(F.when(F.col(c).isNull(), F.col("_c"))), F.lit(0)).alias(c) for c in df.columns])
    check = lambda kind, column, found: F.struct(F.lit(kind).alias("check_name"), F.lit(column).alias("column_name"),
                                                 found.cast("long").alias("violations"))
    checks = F.array(check("repeated_row", "", F.col("_rows") - F.col("_distinct")),
                     *[check("null_value", c, F.col(c)) for c in df.columns])
    return totals.select(F.lit(name).alias("table_name"), F.col("_rows").alias("rows_checked"), F.explode(checks).alias("_c")).select(
        "table_name", "_c.*", "rows_checked")


def _id_checks(t: Tables, table_rows: int) -> DataFrame:
    """repeated_id and orphan_id: rows whose id occurs on several rows, or not in its dimension.

    Ids of trucks, drivers, customers and routes stand on many rows each and are counted before
    the shuffle. Ids of loads and of a table's own rows hardly repeat, so counting them first would
    only fill memory: they are dealt to tasks whose number follows ``table_rows``.
    """
    checks = [(name, "repeated_id", t[name].columns[0], None, None) for name in TABLE_NAMES if name not in NO_ID_TABLES]
    checks += [(table, "orphan_id", column, dim, key) for table, column, dim, key in FOREIGN_KEYS]

    def ids(numbers: list[int]) -> DataFrame:
        used: dict[str, list] = {name: [] for name in TABLE_NAMES}
        for number in numbers:
            table, _, column, dim, key = checks[number]
            for name, c, known in [(table, column, False)] + ([(dim, key, True)] if dim else []):
                used[name].append(F.struct(F.lit(number).alias("_check"), F.col(c).alias("_id"), F.lit(known).alias("_known")))
        return union_all([t[name].select(F.explode(F.array(*some)).alias("_i")).select("_i.*")
                          for name, some in used.items() if some]).filter(F.col("_id").isNotNull())

    def count(rows: DataFrame) -> DataFrame:
        return rows.groupBy("_check", "_id").agg(F.count_if(~F.col("_known")).alias("_n"), F.max("_known").alias("_found"))

    shared = [n for n, c in enumerate(checks) if c[3] not in (None, "loads")]
    single = [n for n in range(len(checks)) if n not in shared]
    tasks = 1 + table_rows // ROWS_PER_TASK
    per_id = count(ids(shared)).union(count(ids(single).repartition(tasks, "_check", "_id")))
    orphan = F.col("_check").isin([n for n, c in enumerate(checks) if c[1] == "orphan_id"])
    wrong = per_id.filter((orphan & ~F.col("_found")) | (~orphan & (F.col("_n") > 1)))
    # a row for each check, so that those without a finding are there too
    listed = t.spark.createDataFrame([(n, *c[:3]) for n, c in enumerate(checks)],
                                     "_check int, table_name string, check_name string, column_name string")
    return listed.join(wrong.groupBy("_check").agg(F.sum("_n").alias("_n")), "_check", "left").select(
        "table_name", "check_name", "column_name", F.coalesce("_n", F.lit(0)).cast("long").alias("violations"))


def data_quality_report(t: Tables) -> DataFrame:
    """Violations per (table, check, column): null values, repeated ids, repeated rows and
    orphan foreign keys, each with the table's row count; 0 where a check finds nothing.

    The row checks are some sixty rows; they are stored, as the id checks take the row counts from them.
    """
    rows = materialize(union_all([_row_checks(name, t[name]) for name in TABLE_NAMES]))
    sizes = rows.filter("check_name = 'repeated_row'").select("table_name", "rows_checked")
    table_rows = sizes.agg(F.sum("rows_checked")).first()[0]
    return rows.unionByName(_id_checks(t, table_rows).join(sizes, "table_name"))


def data_quality_report_sql() -> str:
    """Reference SQL for the report, generated from the declared schemas."""
    from haulkpi.sources import TABLE_SCHEMAS
    parts = []
    for name in TABLE_NAMES:
        cols = [f.name for f in TABLE_SCHEMAS[name].fields]
        for c in cols:
            parts.append(f"SELECT '{name}' AS table_name, 'null_value' AS check_name, '{c}' AS column_name, "
                         f"count(*) FILTER (WHERE {c} IS NULL) AS violations, count(*) AS rows_checked FROM {name}")
        parts.append(f"SELECT '{name}', 'repeated_row', '', count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {name})), "
                     f"count(*) FROM {name}")
        if name not in NO_ID_TABLES:
            k = cols[0]
            parts.append(f"SELECT '{name}', 'repeated_id', '{k}', coalesce((SELECT sum(n) FROM (SELECT count(*) AS n FROM {name} "
                         f"WHERE {k} IS NOT NULL GROUP BY {k} HAVING count(*) > 1)), 0), count(*) FROM {name}")
    for table, column, dim, key in FOREIGN_KEYS:
        parts.append(f"SELECT '{table}', 'orphan_id', '{column}', count(*) FILTER (WHERE {column} IS NOT NULL AND "
                     f"{column} NOT IN (SELECT {key} FROM {dim} WHERE {key} IS NOT NULL)), count(*) FROM {table}")
    return "\nUNION ALL ".join(parts)


# -- removal of re-sent rows ---------------------------------------------------------------
def distinct_rows(df: DataFrame) -> DataFrame:
    """Exactly the distinct rows (nulls equal to nulls), every column kept as stored."""
    return df.distinct()


@dataclass(frozen=True)
class DedupeResult:
    """Outcome of a deduplication job: where the table is and how many rows it removed."""
    path: str
    rows_in: int
    rows_out: int

    @property
    def removed(self) -> int:
        return self.rows_in - self.rows_out


def write_distinct(spark: SparkSession, df: DataFrame, path: str) -> DedupeResult:
    """Store the distinct rows of ``df`` as parquet at ``path`` and count what was removed.

    The row counts come from parquet footers (input and written table), so the
    report costs no extra pass over the data.
    """
    schema = df.schema
    distinct_rows(df).write.mode("errorifexists").parquet(path)
    rows_in = df.count()
    rows_out = spark.read.schema(schema).parquet(path).count()
    return DedupeResult(path, rows_in, rows_out)


def dedupe_trips(t: Tables, path: str) -> DedupeResult:
    """Write trips without re-sent duplicates to ``path``."""
    return write_distinct(t.spark, t.trips, path)


def dedupe_delivery_events(t: Tables, path: str) -> DedupeResult:
    """Write delivery events without repeated rows to ``path`` (text kept exactly as sent)."""
    return write_distinct(t.spark, t.delivery_events, path)


DEDUPE_TRIPS_SQL = "SELECT DISTINCT * FROM trips"
DEDUPE_DELIVERY_EVENTS_SQL = "SELECT DISTINCT * FROM delivery_events"
