"""Whitening of embeddings with an exact covariance.

Vectors are scaled to whole numbers, and their covariance is computed without any rounding.
The cross-products come from bit slices: the numbers, shifted to start at zero, are cut into
bit planes, and each dimension's planes are packed across rows, 64 rows to a word.  The
product sum of two dimensions is then the number of ones that two planes have in common,
weighted by the planes' powers of two.  Sums are centred while they are still whole numbers;
only the centred ones become floating-point numbers, for the eigenvectors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmflow.llm.frames import saved

SCALE, SHIFT = 1024, 100_000
COMPONENTS = 8
# Larger numbers have no exact scaled value as a double.
MAX_ABS = 2.0**42
_BLOCK_ROWS = 1 << 16


class Fit(NamedTuple):
    """Count of the vectors, their least values and sums by dimension, and the components with their variances."""

    n: int
    low: np.ndarray
    sums: np.ndarray
    vectors: np.ndarray
    variances: np.ndarray
    trace: float


def scaled(vector: Column) -> Column:
    """The vector in whole numbers; null where they have no place in 64 bits."""
    return F.transform(vector.cast("array<double>"), lambda c: F.try_add(F.floor(c * SCALE), F.lit(SHIFT)))


def _matrix(column: pa.Array) -> np.ndarray:
    """Vectors of equal length as rows."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def cross_products(x: np.ndarray, bits: int) -> np.ndarray:
    """Exact ``x.T @ x`` for whole numbers from 0 with so many bits, in Python integers."""
    rows, dims = x.shape
    padded = np.zeros((dims, -(-rows // 64) * 64), dtype=np.int64)
    padded[:, :rows] = x.T
    planes = np.stack([np.packbits((padded >> b & 1).astype(np.uint8), axis=1).view(np.uint64) for b in range(bits)], axis=1)
    flat = planes.reshape(dims * bits, -1)
    weights = np.array([[1 << (a + b) for b in range(bits)] for a in range(bits)], dtype=object)
    out = np.zeros((dims, dims), dtype=object)
    for i in range(dims):
        shared = np.stack([np.bitwise_count(plane & flat[i * bits :]).sum(axis=1, dtype=np.int64) for plane in planes[i]])
        out[i, i:] = out[i:, i] = (shared.reshape(bits, dims - i, bits).transpose(1, 0, 2) * weights).sum(axis=(1, 2))
    return out


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    held, size = [], 0
    for batch in batches:
        if batch.num_rows:
            held.append(_matrix(batch.column(0)))
            size += batch.num_rows
        if size >= _BLOCK_ROWS:
            yield np.concatenate(held)
            held, size = [], 0
    if held:
        yield np.concatenate(held)


def fit(rows: DataFrame) -> Fit | None:
    """The principal components of the whole-number vectors in column ``x``, all of one length."""

    def ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for x in _blocks(batches):
            # Sums of 32-bit halves cannot overflow within a block.
            sums = [(int(high) << 32) + int(low) for high, low in zip((x >> 32).sum(axis=0), (x & 0xFFFFFFFF).sum(axis=0))]
            columns = [pa.array(np.arange(x.shape[1])), pa.array([len(x)] * x.shape[1]), pa.array(x.min(axis=0)), pa.array(x.max(axis=0)), pa.array(map(str, sums))]
            yield pa.RecordBatch.from_arrays(columns, ["dim", "n", "low", "high", "sum"])

    measured = rows.select("x").mapInArrow(ranges, "dim long, n long, low long, high long, sum string").groupBy("dim")
    by_dim = measured.agg(F.sum("n").alias("n"), F.min("low").alias("low"), F.max("high").alias("high"), F.sum(F.col("sum").cast("decimal(38,0)")).alias("sum")).orderBy("dim").collect()
    if not by_dim:
        return None
    n, dims, low = by_dim[0]["n"], len(by_dim), np.array([r["low"] for r in by_dim])
    bits = max(int(r["high"] - r["low"]).bit_length() for r in by_dim) or 1

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum((cross_products(x - low, bits) for x in _blocks(batches)), np.zeros((dims, dims), dtype=object))
        a, b = np.triu_indices(dims)
        yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), pa.array([str(v) for v in total[a, b]])], ["a", "b", "product"])

    summed = rows.select("x").mapInArrow(products, "a long, b long, product string").groupBy("a", "b").agg(F.sum(F.col("product").cast("decimal(38,0)")).alias("product"))
    sums = np.array([int(r["sum"]) for r in by_dim], dtype=object)
    shifted = sums - n * low.astype(object)
    scatter = np.zeros((dims, dims))
    for a, b, product in summed.collect():
        scatter[a, b] = scatter[b, a] = float(n * int(product) - shifted[a] * shifted[b]) / n / n
    variances, vectors = np.linalg.eigh(scatter)
    return Fit(n, low, sums, vectors[:, ::-1], variances[::-1], float(np.trace(scatter)))


def whiten(vectors: DataFrame, components: int = COMPONENTS, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Each vector's coordinates on the first principal components, scaled to unit variance.

    Returns ``id_col``, ``n`` (vectors that took part), ``deviation`` (the exact squared distance
    from the mean in units of ``1 / n``, a decimal), ``whitened`` and ``explained`` (arrays with an
    entry for each component) and ``identity_error``: how far the covariance of ``whitened`` is
    from the identity, measured over all rows.

    Vectors that are null, empty, hold null, non-finite or very large (from 2 ** 42) components, or have
    another length than most take no part.  Ids may be null or repeat.  A component in which
    the vectors do not differ has null coordinates.  An empty table gives no rows.
    """
    v = F.col("v")
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("v"))
    rows = rows.filter((F.size(v) > 0) & ~F.exists(v, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) >= MAX_ABS)))
    length = rows.groupBy(F.size(v).alias("length")).count().orderBy(F.desc("count"), "length").first()
    rows = rows.filter(F.size(v) == (length["length"] if length else 0)).select("id", scaled(v).alias("x"))
    found = fit(rows)
    id_type = vectors.schema[id_col].dataType.simpleString()
    if found is None:
        empty = f"{id_col} {id_type}, n long, deviation decimal(38,0), whitened array<double>, explained array<double>, identity_error double"
        return vectors.sparkSession.createDataFrame([], empty)

    kept = min(components, len(found.variances))
    # Below this share of the whole variance a component is rounding error.
    varies = found.variances[:kept] > found.trace * len(found.variances) * np.finfo(float).eps
    deviations = np.sqrt(np.where(varies, found.variances[:kept], 1))
    bound = max(int(s) for s in found.sums - found.n * found.low.astype(object)) if found.n else 0

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shifted = found.sums - found.n * found.low.astype(object)
        for batch in batches:
            if not batch.num_rows:
                continue
            x = _matrix(batch.column(1)) - found.low
            # Whole numbers beyond 64 bits are computed as Python integers, more slowly.
            largest = max(int(x.max()) * found.n, bound)
            kind = np.int64 if largest**2 * x.shape[1] < 2**63 else object
            apart = x.astype(kind) * found.n - shifted.astype(kind)
            distance = (apart * apart).sum(axis=1)
            whitened = (apart / found.n).astype(float) @ found.vectors[:, :kept] / deviations
            masked = [[w if ok else None for w, ok in zip(row, varies)] for row in whitened.tolist()]
            columns = [batch.column(0), pa.array([str(d) for d in distance]), pa.array(masked, pa.list_(pa.float64()))]
            yield pa.RecordBatch.from_arrays(columns, ["id", "deviation", "whitened"])

    projected = saved(rows.mapInArrow(project, f"id {id_type}, deviation string, whitened array<double>"), "whitened_vectors")
    pairs = [(i, j) for i in range(kept) for j in range(i, kept) if varies[i] and varies[j]]
    error = 0.0
    if pairs:
        covariances = projected.agg(*[F.covar_pop(F.col("whitened")[i], F.col("whitened")[j]).alias(f"c{i}_{j}") for i, j in pairs]).first()
        error = max(abs(c - (i == j)) for c, (i, j) in zip(covariances, pairs))
    explained = [float(e) / found.trace if found.trace else math.nan for e in found.variances[:kept]]
    return projected.select(
        F.col("id").alias(id_col), F.lit(found.n).cast("long").alias("n"), F.col("deviation").cast("decimal(38,0)").alias("deviation"), "whitened",
        F.array(*[F.lit(e) for e in explained]).alias("explained"), F.lit(float(error)).alias("identity_error"),
    )
