"""Whitening against integer arithmetic over all rows and numpy's covariance."""

from collections import defaultdict

import numpy as np
import pytest

from haulkpi.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, n int, component string"


def test_bit_planes_count_exact_products():
    rng = np.random.default_rng(1)
    for high, rows in ((2, 1), (100, 64), (1 << 20, 130), (1 << 40, 200)):
        values = rng.integers(0, high, (rows, 5))
        exact = values.astype(object).T @ values.astype(object)
        assert (np.triu(whitening.cross_products(values)) == np.triu(exact)).all()
    assert not whitening.cross_products(np.zeros((3, 2), np.int64)).any()


@pytest.mark.parametrize("spread", [1.0, 3e3])
def test_whitened_rows_equal_a_plain_calculation(spark, monkeypatch, spread):
    monkeypatch.setattr(whitening, "ROWS", 50)
    rng = np.random.default_rng(2)
    mixed = rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6)) * [1, 1, spread, 1, 1, 1]
    rows = [(i, v.astype(np.float32).tolist()) for i, v in enumerate(mixed)]
    rows += [(1000 + i, rows[5][1]) for i in range(150)] + [(5, rows[5][1]), (None, rows[6][1])]
    broken = [(-1, None), (-2, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (-3, [float("nan")] * 6), (-4, [0.0] * 5 + [float("-inf")]), (-5, [])]
    table = spark.createDataFrame([(i, v, 1, "x") for i, v in rows + broken], SCHEMA).repartition(7)
    got = whitening.whiten(table, components=4, offset=1_000_000).collect()
    assert len(got) == 4 * len(rows)

    fixed = {i: [int(np.floor(64 * float(np.float32(c)))) + 1_000_000 for c in v] for i, v in rows}
    different = list({tuple(x) for x in fixed.values()})
    n, sums = len(different), [sum(column) for column in zip(*different)]
    covariance = np.cov(np.array(different, float) - 1_000_000, rowvar=False, bias=True)
    explained = np.sort(np.linalg.eigvalsh(covariance))[::-1][:4] / np.trace(covariance)
    scores = defaultdict(dict)
    for r in got:
        deviation = sum((n * x - s) ** 2 for x, s in zip(fixed[r.vec_id], sums))
        assert (r.n, r.deviation) == (n, deviation if deviation < 2 ** 63 else None)
        assert r.explained == pytest.approx(explained[r.component - 1], rel=1e-6) and r.identity_error < 1e-6
        scores[tuple(fixed[r.vec_id])][r.component] = r.whitened
    whitened = np.array([[s[c] for c in (1, 2, 3, 4)] for s in scores.values()])
    assert np.allclose(np.cov(whitened, rowvar=False, bias=True), np.eye(4), atol=1e-6)
    # each component is the centred vector along one axis
    centred = np.array(list(scores), float) - np.array(sums) / n
    axes = np.linalg.lstsq(centred, whitened, rcond=None)[0]
    assert np.allclose(centred @ axes, whitened, atol=1e-6)
    assert np.allclose(covariance @ axes, axes * (explained * np.trace(covariance)), rtol=1e-5, atol=1e-5 * np.abs(axes).max())


def test_vectors_without_variance_give_no_rows(spark):
    table = spark.createDataFrame([(1, [0.5, 0.25], 1, "x")] * 3, SCHEMA)
    assert whitening.whiten(table).count() == 0
    assert whitening.whiten(table.limit(0)).columns == whitening.whiten(table).columns
    two = spark.createDataFrame([(1, [0.5, 0.25], 1, "x"), (2, [0.5, 0.75], 1, "x")], SCHEMA)
    assert sorted((r.vec_id, r.component, abs(round(r.whitened, 9))) for r in whitening.whiten(two).collect()) == [(1, 1, 1.0), (2, 1, 1.0)]
