"""Ordered positions, competition ranks and running sums without one-task windows.

``Window.orderBy(...)`` with no partition key, or a partition key with few
values such as a month, sends every row of a group to a single task. The
operator here gives the same numbers with the work spread over many tasks:

1. range-partition the rows on (group, order) into P balanced slices (the
   order ends with a unique tie-breaker, so even one hot value is split) and
   checkpoint, which fixes slice boundaries for both passes below and cuts the
   lineage;
2. inside each (slice, group) compute local positions, competition ranks and
   running sums with an ordinary window (one shuffle of the slice rows);
3. summarise each (slice, group) as one row (count, sum, first and last rank
   value, start of the trailing tie run), at most P + G rows, and turn the
   summaries into offsets: rows and sums of earlier slices of the group, and
   the rank of a tie run that began in an earlier slice;
4. broadcast the offsets (size bounded by P + G, not by the data) and add them.

The group key is meant to have few values (none, or a calendar month): a key
with many values already spreads an ordinary partitioned window over tasks,
and would make the offsets grow with it.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from haulkpi.operators.storage import ensure_checkpoint_dir


def _null_safe_eq(left: DataFrame, right: DataFrame, cols: Sequence[str],
                  right_prefix: str) -> Column | None:
    conds = [left[c].eqNullSafe(right[f"{right_prefix}{c}"]) for c in cols]
    return reduce(lambda a, b: a & b, conds) if conds else None


def ordered_rank(df: DataFrame, order: Sequence[Column], *,
                 group_by: Sequence[str] = (),
                 rank_by: str | None = None,
                 sum_col: str | None = None,
                 position_col: str | None = "_position",
                 rank_col: str | None = None,
                 running_col: str | None = None,
                 group_rows_col: str | None = None,
                 group_total_col: str | None = None,
                 partitions: int | None = None) -> DataFrame:
    """Add order-dependent columns to ``df`` within each ``group_by`` group.

    ``order`` must be a total order inside a group (end it with a unique key).
    ``rank_by`` names the column whose equal values share a competition rank;
    it must be the leading column of ``order`` and must not be null.

    Added columns (names chosen by the caller, None to skip):
      position_col     1-based row number in ``order``
      rank_col         1 + number of rows of the group strictly before in rank_by
      running_col      sum of ``sum_col`` over this row and all rows before it
      group_rows_col   rows in the group
      group_total_col  sum of ``sum_col`` over the group
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n_parts = partitions or max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    group_by = list(group_by)
    original = df.columns

    sort_exprs = [F.col(g).asc_nulls_first() for g in group_by] + list(order)
    stable = df.repartitionByRange(n_parts, *sort_exprs).checkpoint(eager=True)
    sliced = stable.withColumn("_pid", F.spark_partition_id())
    part_keys = ["_pid", *group_by]

    w = Window.partitionBy(*part_keys).orderBy(*order)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = sliced.withColumn("_lpos", F.row_number().over(w))
    if sum_col:
        local = local.withColumn("_lsum", F.sum(sum_col).over(upto))
    if rank_by:
        local = local.withColumn("_prev", F.lag(rank_by).over(w))
        local = local.withColumn(
            "_start", F.when(F.col("_prev").isNull() | (F.col("_prev") != F.col(rank_by)),
                             F.col("_lpos")))
        local = local.withColumn("_lrank", F.last("_start", ignorenulls=True).over(upto))

    aggs = [F.count(F.lit(1)).alias("_n")]
    if sum_col:
        aggs.append(F.sum(sum_col).alias("_sum"))
    if rank_by:
        aggs += [F.min_by(rank_by, "_lpos").alias("_first"),
                 F.max_by(rank_by, "_lpos").alias("_last"),
                 F.max_by("_lrank", "_lpos").alias("_last_run_start")]
    summary = local.groupBy(*part_keys).agg(*aggs)

    by_slice = Window.partitionBy(*group_by).orderBy("_pid")
    earlier = by_slice.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*group_by)
    off = summary.withColumn("_rows_before",
                             F.coalesce(F.sum("_n").over(earlier), F.lit(0)).cast("long"))
    if sum_col:
        zero = F.lit(0).cast(df.schema[sum_col].dataType)
        off = off.withColumn("_sum_before", F.coalesce(F.sum("_sum").over(earlier), zero))
        off = off.withColumn("_grp_total", F.sum("_sum").over(whole))
    off = off.withColumn("_grp_n", F.sum("_n").over(whole).cast("long"))
    if rank_by:
        starts = (off.groupBy(*group_by, "_last")
                  .agg(F.min(F.col("_rows_before") + F.col("_last_run_start")).alias("_vstart")))
        starts = starts.select(*[F.col(g).alias(f"_s_{g}") for g in group_by],
                               F.col("_last").alias("_s_last"), "_vstart")
        cond = off["_first"] == starts["_s_last"]
        gcond = _null_safe_eq(off, starts, group_by, "_s_")
        if gcond is not None:
            cond = cond & gcond
        off = (off.join(starts, cond, "left")
               .withColumn("_lead", F.least(F.col("_rows_before") + F.lit(1),
                                            F.coalesce(F.col("_vstart"),
                                                       F.col("_rows_before") + F.lit(1))))
               .drop(*[f"_s_{g}" for g in group_by], "_s_last", "_vstart"))

    keep = ["_pid", *group_by, "_rows_before", "_grp_n"]
    if sum_col:
        keep += ["_sum_before", "_grp_total"]
    if rank_by:
        keep.append("_lead")
    off = off.select(*[F.col(c).alias(f"_o_{c}") for c in keep])
    cond = local["_pid"] == off["_o__pid"]
    gcond = _null_safe_eq(local, off, group_by, "_o_")
    if gcond is not None:
        cond = cond & gcond
    joined = local.join(F.broadcast(off), cond, "inner")

    out = [F.col(c) for c in original]
    if position_col:
        out.append((F.col("_o__rows_before") + F.col("_lpos")).cast("long").alias(position_col))
    if rank_col:
        if not rank_by:
            raise ValueError("rank_col needs rank_by")
        out.append(F.when(F.col("_lrank") == 1, F.col("_o__lead"))
                   .otherwise(F.col("_o__rows_before") + F.col("_lrank"))
                   .cast("long").alias(rank_col))
    if running_col:
        out.append((F.col("_o__sum_before") + F.col("_lsum")).alias(running_col))
    if group_rows_col:
        out.append(F.col("_o__grp_n").alias(group_rows_col))
    if group_total_col:
        out.append(F.col("_o__grp_total").alias(group_total_col))
    return joined.select(*out)


def rank_measures(df: DataFrame, key: str, measures: Mapping[str, Column], *, group_by: Sequence[str] = (),
                  score: Callable[[Column, Column], Column] = lambda rank, rows: rank) -> DataFrame:
    """Rank the rows of ``df`` by several measures at once, with a single ordered pass.

    ``measures`` maps each new column to the value it ranks, highest first; equal values share
    a competition rank (1, 1, 3) and a row without the value gets null. ``key`` is unique within
    ``group_by``. ``score`` turns (rank, ranked rows of the group) into the int to report.

    Each row is repeated once per measure, so all rankings share one range shuffle; the rows
    are then put together again by their key.
    """
    keys = [*group_by, key]
    values = F.array(*[F.struct(F.lit(name).alias("name"), value.cast("double").alias("value"))
                       for name, value in measures.items()])
    rest = [c for c in df.columns if c not in keys]
    rows = df.select(*keys, F.struct(F.lit(True), *rest).alias("_rest"), F.explode(values).alias("_m")).select(
        *keys, "_rest", F.col("_m.name").alias("_name"), F.col("_m.value").isNotNull().alias("_ranked"),
        F.coalesce("_m.value", F.lit(0.0)).alias("_value"))
    ranked = ordered_rank(rows, [F.col("_value").desc(), F.col(key).asc()],
                          group_by=["_name", "_ranked", *group_by], rank_by="_value", position_col=None,
                          rank_col="_rank", group_rows_col="_rows")
    result = score(F.col("_rank"), F.col("_rows")).cast("int")
    wide = ranked.groupBy(*keys).agg(
        F.first("_rest").alias("_rest"),
        *[F.max(F.when((F.col("_name") == name) & F.col("_ranked"), result)).alias(name) for name in measures])
    return wide.select(*keys, *[F.col("_rest").getField(c).alias(c) for c in rest], *measures)


def top_k(df: DataFrame, order: Sequence[Column], k: int,
          position_col: str = "rank_position") -> DataFrame:
    """The first ``k`` rows in ``order`` numbered 1..k.

    ``orderBy().limit(k)`` plans as TakeOrderedAndProject: every task keeps
    its own best k and only those k x tasks rows meet in one place, so the
    numbering window below runs over at most k rows.
    """
    best = df.orderBy(*order).limit(int(k))
    numbered = best.withColumn(position_col, F.row_number().over(Window.orderBy(*order)))
    return numbered.select(position_col, *df.columns)
