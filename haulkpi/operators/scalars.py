"""Company-wide figures attached to every row without a join.

Shares, thresholds and fitted coefficients are one-row aggregates (a total,
a quantile cut, a regression fit). The one row is attached as a single scalar
subquery holding all its columns in one struct: Spark runs the aggregate once,
then reads the values as constants inside the consuming stage. There is no
cross join and nothing grows with the data but the aggregate's input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_totals(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """``df`` with every column of the one-row frame ``one_row`` added as a constant.

    ``one_row`` must yield at most one row (a global aggregate, or a filter on a
    unique position); when it is empty its columns are null.
    """
    packed = one_row.select(F.struct(*one_row.columns).alias("_totals")).scalar()
    return (df.select("*", packed.alias("_totals"))
            .select(*[F.col(c) for c in df.columns],
                    *[F.col("_totals").getField(c).alias(c) for c in one_row.columns]))
