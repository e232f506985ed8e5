"""Whitening of embedding vectors from exact sums of their fixed-point entries.

Entries become whole numbers. The scatter matrix of the different vectors is then
counted, not multiplied: each dimension's bits are laid across the rows, 64 rows to a
word, so that the cross-product of two dimensions is the sum over their bit planes of
2**(a + b) times the number of ones both planes share. Sums of whole numbers are exact
in any order, and so is the covariance numerator ``n * sum(xy) - sum(x) * sum(y)``, which
in floating point loses its digits to a large common offset. Only the finished matrix is
rounded, once, before its eigenvectors are taken.
"""

from __future__ import annotations

import decimal
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from haulkpi.operators.storage import materialize

#: Rows whose bit planes are counted together.
ROWS = 1 << 12


def fixed_point(vector: Column, scale: int, offset: int) -> Column:
    """``floor(scale * entry) + offset`` for each entry as array<long>; null if the vector or an entry
    is null or not finite."""
    values = vector.cast("array<double>")
    finite = F.forall(values, lambda c: F.abs(c) < F.lit(float("inf")))
    return F.when(finite, F.transform(values, lambda c: F.floor(c * F.lit(float(scale))) + F.lit(offset)))


def bit_planes(values: np.ndarray, bits: int) -> np.ndarray:
    """The bits of a (rows, dimensions) array as words of 64 rows: one plane per dimension and bit."""
    padded = np.zeros((-(-len(values) // 64) * 64, values.shape[1]), np.int64)
    padded[:len(values)] = values
    planes = [np.packbits((padded >> b & 1).astype(np.uint8).T, axis=1) for b in range(bits)]
    return np.ascontiguousarray(np.stack(planes, axis=1)).view(np.uint64)


def cross_products(values: np.ndarray) -> np.ndarray:
    """``values.T @ values`` of non-negative whole numbers, exact: upper triangle, as Python integers."""
    bits = max(1, int(values.max(initial=0)).bit_length())
    planes, d = bit_planes(values, bits), values.shape[1]
    exact = np.int64 if 2 * bits + len(values).bit_length() < 63 else object
    weights = np.array([1 << b for b in range(bits)], exact)
    out = np.zeros((d, d), object)
    for i in range(d):
        shared = np.zeros((d - i, bits), exact)
        for a in range(bits):
            both = np.bitwise_count(planes[i, a] & planes[i:]).sum(axis=2, dtype=np.int64)
            shared = shared + both.astype(exact) * weights[a]
        out[i, i:] = (shared * weights).sum(axis=1).tolist()
    return out


def _entries(column: pa.Array, dimensions: int) -> np.ndarray:
    return np.asarray(column.flatten()).reshape(-1, dimensions)


def _scatter(dimensions: int, offset: int):
    """Sums for each partition, relative to ``offset``: the count at (-1, -1), sums at (i, -1), products at (i, j)."""
    def scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, sums, products = 0, np.zeros(dimensions, object), np.zeros((dimensions, dimensions), object)
        for batch in batches:
            for at in range(0, len(batch), ROWS):
                x = _entries(batch.column(0).slice(at, ROWS), dimensions)
                least = x.min(axis=0)
                shifted = x - least
                base, part = least.astype(object) - offset, shifted.astype(object).sum(axis=0)
                products = products + (cross_products(shifted) + np.outer(base, part) + np.outer(part, base)
                                       + np.outer(base, base) * len(x))
                sums, n = sums + part + base * len(x), n + len(x)
        if n:
            i, j = np.triu_indices(dimensions)
            none = np.full(dimensions, -1)
            values = [n, *sums, *products[i, j]]
            yield pa.RecordBatch.from_arrays([
                pa.array(np.concatenate(([-1], np.arange(dimensions), i)).astype(np.int32)),
                pa.array(np.concatenate(([-1], none, j)).astype(np.int32)),
                pa.array([decimal.Decimal(int(v)) for v in values], pa.decimal128(38, 0))], ["i", "j", "value"])
    return scatter


@dataclass(frozen=True)
class Whitening:
    """Everything needed to whiten a vector: its size grows with the dimensions alone.

    ``n`` different vectors with ``sums`` (relative to ``offset``) were fitted; ``axes`` holds a
    unit eigenvector per column and ``variances`` their eigenvalues, largest first.
    """
    n: int
    offset: int
    sums: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    explained: np.ndarray

    def centred(self, x: np.ndarray) -> np.ndarray:
        """n times the distance from the mean, exact."""
        return self.n * (x - self.offset) - self.sums

    def scores(self, centred: np.ndarray) -> np.ndarray:
        return (centred / self.n) @ self.axes / np.sqrt(self.variances)


def whitening_of(n: int, sums: list[int], products: dict[tuple[int, int], int], offset: int, components: int) -> Whitening:
    """The leading ``components`` of the covariance. Directions without variance can't be whitened and are left out."""
    d = len(sums)
    covariance = np.zeros((d, d))
    for (i, j), total in products.items():
        covariance[i, j] = covariance[j, i] = (n * total - sums[i] * sums[j]) / (n * n)
    values, vectors = np.linalg.eigh(covariance)
    order = np.argsort(-values, kind="stable")[:components]
    order = order[values[order] > values.max(initial=0) * d * np.finfo(float).eps]
    return Whitening(n, offset, np.array(sums, np.int64), vectors[:, order], values[order],
                     values[order] / np.trace(covariance))


def fit_whitening(fixed: DataFrame, components: int, offset: int) -> tuple[Whitening, float] | None:
    """Fit on each different vector of the one column of ``fixed`` once; None if there is none.

    The second value is the largest entry by which the covariance of the whitened vectors, measured
    on them, departs from the identity. The driver gets one number per pair of dimensions.
    """
    vectors = materialize(fixed.distinct())
    dimensions = vectors.agg(F.max(F.size(F.col(vectors.columns[0])))).first()[0]
    if not dimensions:
        return None
    parts = vectors.mapInArrow(_scatter(dimensions, offset), "i int, j int, value decimal(38,0)")
    total = {(r.i, r.j): int(r.value) for r in parts.groupBy("i", "j").agg(F.sum("value").alias("value")).collect()}
    n, sums = total.pop((-1, -1)), [total.pop((i, -1)) for i in range(dimensions)]
    fit = whitening_of(n, sums, total, offset, components)
    k = len(fit.variances)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pd.DataFrame]:
        both = np.zeros((k, k))
        for batch in batches:
            scores = fit.scores(fit.centred(_entries(batch.column(0), dimensions)))
            both += scores.T @ scores
        i, j = np.indices((k, k)).reshape(2, -1).astype(np.int32)
        yield pa.RecordBatch.from_arrays(list(map(pa.array, (i, j, both.ravel()))), ["i", "j", "value"])

    measured = vectors.mapInArrow(products, "i int, j int, value double").groupBy("i", "j").agg(F.sum("value").alias("value"))
    error = measured.agg(F.max(F.abs(F.col("value") / n - (F.col("i") == F.col("j")).cast("double")))).first()[0]
    return fit, error or 0.0


def whiten(vectors: DataFrame, *, components: int = 16, scale: int = 64, offset: int = 0, id_col: str = "vec_id",
           vector_col: str = "embedding") -> DataFrame:
    """Project vectors on the principal axes of their corpus, each with variance 1.

    Entries are rounded down to a ``scale``-th and moved by ``offset``; as all sums are exact, the
    offset costs no digits. Every different vector counts once in the fit.
    One row for each row of ``vectors`` and component: id, component (from 1, by falling
    variance), n (vectors fitted), deviation (squared distance from the mean times n**2, exact; null
    where it exceeds a long), whitened, explained (the component's share of the variance),
    identity_error (how far the whitened vectors' covariance departs from the identity).

    Rows whose vector is null, empty, or holds null, NaN or infinite entries are left out;
    repeated rows and null ids stay. Vectors must have one length. Without two different vectors
    there is no variance and no row.
    """
    fixed = vectors.select(F.col(id_col).alias("id"), fixed_point(F.col(vector_col), scale, offset).alias("x")).filter(
        F.size("x") > 0)
    fitted = fit_whitening(fixed.select("x"), components, offset)
    schema = T.StructType([T.StructField(id_col, vectors.schema[id_col].dataType)] + T._parse_datatype_string(
        "component int, n long, deviation long, whitened double, explained double, identity_error double").fields)
    if fitted is None:
        return vectors.sparkSession.createDataFrame([], schema)
    fit, error = fitted
    k = len(fit.variances)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            centred = fit.centred(_entries(batch.column(1), len(fit.sums)))
            fits = np.square(centred.astype(float)).sum(axis=1) < 2.0 ** 63 * (1 - 1e-9)
            deviation = np.square(np.where(fits[:, None], centred, 0)).sum(axis=1)
            rows, m = np.repeat(np.arange(len(batch)), k), len(batch)
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(rows)), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), m)),
                pa.array(np.full(m * k, fit.n)), pa.array(deviation[rows], mask=~fits[rows]),
                pa.array(fit.scores(centred).ravel()), pa.array(np.tile(fit.explained, m)),
                pa.array(np.full(m * k, error))], schema.names)

    return fixed.mapInArrow(project, schema)
