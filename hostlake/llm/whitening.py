"""Whitening of embeddings with exact covariances, by bit-sliced cross-products.

Entries become integers on a fixed grid.  For the cross-products of all dimensions, a
block of vectors is turned into bit planes: one bit per vector for each binary digit of
each dimension, packed into words.  The product sum of two dimensions is then the sum of
popcounts of ANDed planes, weighted by powers of two.  Only whole numbers are added up,
so neither the order of the rows nor their partitioning changes the result, and the mean
is taken out before anything is rounded.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hostlake.session import new_work_dir

#: The grid has this many steps to 1, and its origin lies here.
STEPS, ORIGIN = 64, 1_000_000
#: Vectors with an entry at or above this size cannot be placed on the grid exactly.
LARGEST = float(1 << 40)
#: Vectors packed into bit planes at once.
BLOCK = 8192


class Whitener(NamedTuple):
    """Mean and scaled components of the fitted vectors."""

    n: int
    #: Sums of the fitted vectors' coordinates above ``low``, and the least and greatest coordinate.
    sums: list[int]
    low: int
    high: int
    #: Rows: unit eigenvectors over the root of their eigenvalue, by falling eigenvalue.
    axes: np.ndarray
    explained: list[float]


def on_grid(vector: Column) -> Column:
    """Each entry as a whole number of steps above the grid's origin."""
    return F.transform(vector, lambda c: F.floor(c.cast("double") * STEPS) + F.lit(ORIGIN).cast("long"))


def _blocks(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Pieces of the batches with the array column as a matrix."""
    for batch in batches:
        for lo in range(0, len(batch), BLOCK):
            piece = batch.slice(lo, BLOCK)
            yield piece, piece[column].flatten().to_numpy(zero_copy_only=False).reshape(len(piece), -1)


def plane_products(values: np.ndarray, bits: int) -> np.ndarray:
    """Popcounts of ANDed bit planes for all pairs of columns, added up by weight.

    ``values`` are from 0 to 2**bits - 1.  Entry [s, i, j] counts for 2**s in the product sum of columns i and j.
    """
    rows, d = values.shape
    digits = (values.T[None] >> np.arange(bits)[:, None, None]) & 1
    packed = np.packbits(digits.astype(np.uint8), axis=2)
    packed = np.pad(packed, ((0, 0), (0, 0), (0, -packed.shape[2] % 8))).view(np.uint64)
    out = np.zeros((2 * bits - 1, d, d), np.int64)
    for i in range(d):
        for b in range(bits):
            out[b:b + bits, i] += np.bitwise_count(packed & packed[b, i]).sum(axis=2, dtype=np.int64)
    return out


def _products(fitted: DataFrame, low: int, high: int) -> DataFrame:
    """Exact sums of ``x_i * x_j`` above ``low``, and of ``x_i`` (as j = -1), over all vectors."""
    bits = max(1, (high - low).bit_length())

    def count(batches):
        total = sums = None
        for _, x in _blocks(batches, "x"):
            values = x - low
            total = plane_products(values, bits) + (0 if total is None else total)
            sums = values.sum(axis=0) + (0 if sums is None else sums)
        if total is not None:
            exact = sum(layer.astype(object) << s for s, layer in enumerate(total))
            i, j = np.triu_indices(len(sums))
            yield pa.RecordBatch.from_arrays([
                pa.array(np.concatenate([i, np.arange(len(sums))]), pa.int32()),
                pa.array(np.concatenate([j, np.full(len(sums), -1)]), pa.int32()),
                pa.array([*exact[i, j].tolist(), *map(int, sums)], pa.decimal128(38, 0)),
            ], ["i", "j", "product"])

    parts = fitted.mapInArrow(count, "i int, j int, product decimal(38,0)")
    return parts.groupBy("i", "j").agg(F.sum("product").cast("decimal(38,0)").alias("product"))


def fit_whitener(fitted: DataFrame, components: int = 16) -> Whitener | None:
    """Eigenvectors of the covariance of the grid vectors ``x``.  None without vectors.

    Only the sums of d * d products reach the driver.  Components without variance are left out.
    """
    n, low, high = fitted.agg(F.count("*"), F.min(F.array_min("x")), F.max(F.array_max("x"))).first()
    if not n:
        return None
    found = {(r.i, r.j): int(r["product"]) for r in _products(fitted, low, high).collect()}
    d = max(i for i, _ in found) + 1
    sums = [found[i, -1] for i in range(d)]
    covariance = np.array([[(n * found[min(i, j), max(i, j)] - sums[i] * sums[j]) / n ** 2 for j in range(d)] for i in range(d)])
    values, vectors = np.linalg.eigh(covariance)
    order = [k for k in np.argsort(-values)[:components] if values[k] > d * np.finfo(float).eps * max(values.max(), 0)]
    return Whitener(n, sums, low, high, (vectors[:, order] / np.sqrt(values[order])).T, [float(values[k] / np.trace(covariance)) for k in order])


def _centred(x: np.ndarray, fit: Whitener) -> np.ndarray:
    """n times the distance from the mean, as whole numbers."""
    wide = fit.n * (fit.high - fit.low + 1) >= 1 << 52
    return (x - fit.low).astype(object if wide else np.int64) * fit.n - np.array(fit.sums, object if wide else np.int64)


def _square_sums(c: np.ndarray) -> list[int]:
    """Exact sum of squares of every row."""
    if c.dtype == object:
        return [int(v) for v in (c * c).sum(axis=1)]
    high, low = c >> 26, c & ((1 << 26) - 1)  # products of halves, added over the dimensions, stay under 64 bits
    parts = ((high * high).sum(axis=1), (high * low).sum(axis=1), (low * low).sum(axis=1))
    return [(a << 52) + (b << 27) + e for a, b, e in zip(*(p.tolist() for p in parts))]


def _identity_error(fitted: DataFrame, fit: Whitener) -> float:
    """Largest absolute entry of the whitened vectors' covariance minus the identity, measured on the vectors."""
    k = len(fit.axes)

    def add(batches):
        total = np.zeros((k, k + 1))
        for _, x in _blocks(batches, "x"):
            z = (_centred(x, fit) / fit.n).astype(float) @ fit.axes.T
            total += z.T @ np.column_stack([z, np.ones(len(z))])
        i, j = np.indices(total.shape)
        yield pa.RecordBatch.from_arrays([pa.array(i.ravel(), pa.int32()), pa.array(j.ravel(), pa.int32()), pa.array(total.ravel())], ["i", "j", "s"])

    sums = np.zeros((k, k + 1))
    for r in fitted.mapInArrow(add, "i int, j int, s double").groupBy("i", "j").agg(F.sum("s").alias("s")).collect():
        sums[r.i, r.j] = r.s / fit.n
    return float(np.abs(sums[:, :k] - np.outer(sums[:, k], sums[:, k]) - np.eye(k)).max(initial=0))


def whiten(vectors: DataFrame, key: str, vector: str, components: int = 16) -> DataFrame:
    """Coordinates of every vector on the strongest components, each scaled to variance 1.

    Returns per row of ``vectors``: the key, ``n`` (distinct vectors that the components were fitted
    on), ``deviation`` (sum of squares of n times the distance from their mean, exact), ``whitened``
    and ``explained`` (arrays by component) and ``identity_error``.  Other columns are not carried.

    Left out are null vectors, those with a null, non-finite or huge entry, and those whose length
    is not the most frequent one (the longer, in a tie).  Copies count once in the fit and all get a
    row.  Vectors without any variance have no components, so their arrays are empty.
    """
    ok = F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double")) < LARGEST, F.lit(False)))
    placed = vectors.where(ok & (F.size(vector) > 0)).select(F.col(key).alias("key"), on_grid(F.col(vector)).alias("x"))
    work = new_work_dir(vectors.sparkSession, "whitening")
    placed.select("x").distinct().write.parquet(f"{work}/distinct")
    distinct = vectors.sparkSession.read.schema("x array<long>").parquet(f"{work}/distinct")
    usual = distinct.groupBy(F.size("x").alias("d")).count().orderBy(F.desc("count"), F.desc("d")).first()
    d = usual.d if usual else 0
    distinct, placed = distinct.where(F.size("x") == d), placed.where(F.size("x") == d)
    fit = fit_whitener(distinct, components)
    error = _identity_error(distinct, fit) if fit else None

    def project(batches):
        for piece, x in _blocks(batches, "x"):
            centred = _centred(x, fit)
            z = (centred / fit.n).astype(float) @ fit.axes.T
            offsets = np.arange(0, z.size + 1, z.shape[1]) if z.shape[1] else np.zeros(len(z) + 1)
            whitened = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(z.ravel()))
            yield pa.RecordBatch.from_arrays([piece["key"], pa.array(_square_sums(centred), pa.decimal128(38, 0)), whitened], ["key", "deviation", "whitened"])

    schema = f"key {vectors.schema[key].dataType.simpleString()}, deviation decimal(38,0), whitened array<double>"
    return placed.mapInArrow(project, schema).select(
        F.col("key").alias(key), F.lit(fit.n if fit else 0).cast("long").alias("n"), "deviation", "whitened",
        F.lit(fit.explained if fit else []).cast("array<double>").alias("explained"), F.lit(error).cast("double").alias("identity_error"),
    )
