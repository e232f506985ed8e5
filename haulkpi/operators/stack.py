"""Stack and aggregate: one shuffle for a fact built from several sources.

A month fact such as truck x month draws on trips, fuel, maintenance and
incidents. Written as "distinct spine of keys, then one left join per source"
it scans every source twice and shuffles once per join. Here each source is
projected to the shared keys plus its own measure inputs (other sources'
columns are null), the projections are unioned by name and a single
``groupBy`` computes every measure. Partial aggregation runs map-side on each
source before the one exchange, so a hot key costs one pre-aggregated row per
map task, not its raw rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def union_all(frames: Sequence[DataFrame], allow_missing: bool = False) -> DataFrame:
    """Union many frames by column name as a balanced tree.

    Each ``unionByName`` re-analyses the plan built so far, so folding n frames
    left to right costs O(n^2) analysis; pairing them costs O(n log n).
    """
    level = list(frames)
    if not level:
        raise ValueError("union_all needs at least one frame")
    while len(level) > 1:
        nxt = [level[i].unionByName(level[i + 1], allowMissingColumns=allow_missing)
               for i in range(0, len(level) - 1, 2)]
        if len(level) % 2:
            nxt.append(level[-1])
        level = nxt
    return level[0]


def stack_aggregate(parts: Sequence[DataFrame], keys: Sequence[str],
                    measures: Sequence[Column]) -> DataFrame:
    """Union ``parts`` by column name (missing columns null) and aggregate once by ``keys``."""
    if not parts:
        raise ValueError("stack_aggregate needs at least one part")
    return union_all(parts, allow_missing=True).groupBy(*keys).agg(*measures)


def blank_measures_on_null_keys(df: DataFrame, keys: Sequence[str],
                                blanks: Mapping[str, object]) -> DataFrame:
    """Replace measures by their blank value on rows where a key is null.

    An equality join never matches a null key, so a spine row with a null
    entity or month carries no measures; ``blanks`` maps each measure column to
    the value it takes then (0 for counts and sums, None for means).
    """
    any_null = None
    for k in keys:
        cond = F.col(k).isNull()
        any_null = cond if any_null is None else (any_null | cond)
    cols = []
    for name in df.columns:
        if name in blanks:
            dtype = df.schema[name].dataType
            blank = F.lit(blanks[name]).cast(dtype)
            cols.append(F.when(any_null, blank).otherwise(F.col(name)).alias(name))
        else:
            cols.append(F.col(name))
    return df.select(*cols)
