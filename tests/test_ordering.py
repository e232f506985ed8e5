"""The distributed ordered rank against a brute-force ordering of the same rows."""

import random

import pytest
from pyspark.sql import functions as F

from haulkpi.operators import ordered_rank, top_k


def brute(rows, group_fn, value_fn, key_fn):
    """Positions, competition ranks and running sums by sorting in Python."""
    out = {}
    groups = {}
    for r in rows:
        groups.setdefault(group_fn(r), []).append(r)
    for g, members in groups.items():
        members.sort(key=lambda r: (-value_fn(r), key_fn(r)))
        running = 0.0
        for i, r in enumerate(members):
            running += value_fn(r)
            better = sum(1 for o in members if value_fn(o) > value_fn(r))
            out[key_fn(r)] = (i + 1, better + 1, running, len(members))
    return out


@pytest.mark.parametrize("partitions", [1, 3, 7])
def test_global_rank_with_hot_value_and_ties(spark, partitions):
    rnd = random.Random(7)
    # one value holds a third of the rows; others collide often
    rows = [(i, 0.0 if i % 3 == 0 else float(rnd.randint(-5, 40))) for i in range(600)]
    df = spark.createDataFrame(rows, "id long, v double")
    got = ordered_rank(df, [F.col("v").desc(), F.col("id").asc()], rank_by="v", sum_col="v",
                       position_col="pos", rank_col="rk", running_col="run", group_rows_col="n",
                       partitions=partitions).collect()
    expected = brute(rows, lambda r: 0, lambda r: r[1], lambda r: r[0])
    assert len(got) == len(rows)
    for r in got:
        pos, rk, run, n = expected[r.id]
        assert (r.pos, r.rk, r.n) == (pos, rk, n)
        assert r.run == pytest.approx(run)


def test_grouped_rank_matches_per_group_order(spark):
    rnd = random.Random(3)
    rows = [(i, i % 4, float(rnd.randint(0, 9))) for i in range(400)]
    df = spark.createDataFrame(rows, "id long, g int, v double")
    got = ordered_rank(df, [F.col("v").desc(), F.col("id").asc()], group_by=["g"], rank_by="v",
                       position_col="pos", rank_col="rk", group_rows_col="n", partitions=5).collect()
    expected = brute(rows, lambda r: r[1], lambda r: r[2], lambda r: r[0])
    for r in got:
        pos, rk, _, n = expected[r.id]
        assert (r.pos, r.rk, r.n) == (pos, rk, n)


def test_group_with_null_key_is_its_own_group(spark):
    rows = [(1, None, 5.0), (2, None, 7.0), (3, 1, 5.0)]
    df = spark.createDataFrame(rows, "id long, g int, v double")
    got = {r.id: r.rk for r in ordered_rank(df, [F.col("v").desc(), F.col("id").asc()], group_by=["g"],
                                             rank_by="v", position_col=None, rank_col="rk").collect()}
    assert got == {1: 2, 2: 1, 3: 1}


def test_top_k_numbers_the_best_rows(spark):
    df = spark.createDataFrame([(i, float(i % 5)) for i in range(20)], "id long, v double")
    got = top_k(df, [F.col("v").desc(), F.col("id").asc()], 3).collect()
    assert [(r.rank_position, r.id) for r in got] == [(1, 4), (2, 9), (3, 14)]


def test_plan_has_no_single_partition_window(spark):
    df = spark.createDataFrame([(i, float(i)) for i in range(50)], "id long, v double")
    ranked = ordered_rank(df, [F.col("v").desc(), F.col("id").asc()], rank_by="v", position_col="p",
                          rank_col="r")
    plan = ranked._jdf.queryExecution().executedPlan().toString()
    window_part = [line for line in plan.splitlines() if "Window" in line]
    assert window_part, plan
    assert all("[]" not in line.split("Window")[1][:3] for line in window_part)
