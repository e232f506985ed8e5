"""Sums per key that follow signed changes instead of being counted anew.

A measure made of sums and counts needs only the rows that came or went: their sums are
added to, or taken from, the stored ones. Doubles are summed as decimals with ten places,
so that rows which come and go leave nothing behind and the result equals a full count
whatever order the changes came in.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from haulkpi.operators.stack import union_all

#: Source rows behind a key's sums; a key without rows is gone.
ROWS = "_rows"
#: How often a source row counts: an integer, negative for rows that were removed.
WEIGHT = "_weight"


def _count_of(column: str) -> str:
    return f"{column}_count"


def _other_than_zero(columns: Sequence[str]) -> Column:
    return F.expr(" OR ".join(f"`{c}` != 0" for c in columns))


def additive_sums(parts: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """The exact sum and the number of non-null values of every other column of ``parts``, per key.

    Parts may have different columns. If they have a column ``_weight``, each row counts that often,
    and keys without any sum or count other than zero are left out.
    """
    rows = union_all(parts, allow_missing=True)
    weighted = WEIGHT in rows.columns
    sums = [f"sum({WEIGHT if weighted else 1}) AS {ROWS}"]
    for field in rows.schema.fields:
        if field.name in (*keys, WEIGHT):
            continue
        c = f"`{field.name}`"
        if isinstance(field.dataType, (T.IntegralType, T.BooleanType)):
            value, zero = f"CAST({c} AS BIGINT)" + (f" * {WEIGHT}" if weighted else ""), "0L"
        elif weighted:
            value, zero = f"try_cast({c} AS DECIMAL(28,10)) * CAST({WEIGHT} AS DECIMAL(9,0))", "0"
        else:
            value, zero = f"try_cast({c} AS DECIMAL(28,10))", "0"
        total = f"coalesce(sum({value}), {zero})"
        sums.append(f"{total if zero == '0L' else f'CAST({total} AS DECIMAL(38,10))'} AS {c}")
        sums.append(f"{f'coalesce(sum(IF({c} IS NULL, 0, {WEIGHT})), 0L)' if weighted else f'count({c})'} AS `{_count_of(field.name)}`")
    found = rows.groupBy(*keys).agg(*map(F.expr, sums))
    return found.filter(_other_than_zero([c for c in found.columns if c not in keys])) if weighted else found


def add_up(sums: DataFrame, change: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Stored sums with those of weighted rows added. Keys that have no row left are gone."""
    both = sums.unionByName(change, allowMissingColumns=True)
    added = both.groupBy(*keys).agg(*[F.expr(f"CAST(coalesce(sum(`{f.name}`), 0) AS {f.dataType.simpleString()}) AS `{f.name}`")
                                      for f in sums.schema.fields if f.name not in keys])
    return added.filter(F.col(ROWS) != 0)


class StoredSums:
    """Spark's ``sum``, ``count``, ``avg`` and ``count_if``, read from rows of :func:`additive_sums`.

    Measures written as ``f.sum("x")`` work on source rows with ``f`` = ``pyspark.sql.functions``
    and on stored sums with ``f`` = ``StoredSums(sums.schema)``.
    """

    def __init__(self, schema: T.StructType):
        self._exact = {f.name for f in schema.fields if isinstance(f.dataType, T.DecimalType)}

    def count(self, c: str) -> Column:
        return F.col(_count_of(c))

    def sum(self, c: str) -> Column:
        total = F.col(c).cast("double") if c in self._exact else F.col(c)
        return F.when(self.count(c) != 0, total)

    def avg(self, c: str) -> Column:
        return F.when(self.count(c) != 0, F.col(c).cast("double") / self.count(c))

    def count_if(self, c: str) -> Column:
        return F.col(c)
