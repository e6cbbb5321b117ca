"""Whitening of embeddings: decorrelated components of unit variance.

Entries are first set on a fixed grid of whole numbers, so sums and products are
exact and don't depend on how rows are dealt over tasks. Every task adds up its
rows to one small matrix; only sums of these reach Spark's driver, whose size
follows the dimensions and not the rows.

The scatter matrix is factored by a Cholesky decomposition that takes the largest
remaining pivot first. One-sided Jacobi rotations then make the columns of the
triangular factor orthogonal: their squared norms are the eigenvalues, and the
columns themselves, at unit length, the components. Small eigenvalues stay accurate
this way, as the scatter matrix itself is never diagonalized.

Left out are rows whose vector is null, is empty, holds a null or a value that isn't
finite or is beyond the grid, or has another length than most vectors (of lengths
equally frequent, the longest counts). Repeated rows count each time. Directions
without any variance have no component. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from math import sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GRID, SHIFT = 64, 1_000_000
FAR = float(1 << 44)  # entries from here on are beyond the grid
ROWS = 4096


@dataclass(frozen=True)
class Whitening:
    """What turns vectors on the grid into whitened ones."""

    n: int
    sums: np.ndarray  # of every dimension over all rows
    eigenvalues: np.ndarray  # of the covariance, falling
    components: np.ndarray  # one unit vector in each column
    total_variance: float

    def whitened(self, x: np.ndarray) -> np.ndarray:
        middle = self.sums // self.n
        centred = (x - middle) - (self.sums - middle * self.n) / self.n
        return centred @ (self.components / np.sqrt(self.eigenvalues))


def pivoted_cholesky(a: np.ndarray) -> np.ndarray:
    """Columns L with L @ L.T = a, as many as a has rank; rows are in a's order."""
    rest, size = a.copy(), len(a)
    columns, open_ones = [], np.ones(size, bool)
    least = size * np.finfo(float).eps * max(a.diagonal().max(initial=0), 0)
    for _ in range(size):
        pivot = int(np.argmax(np.where(open_ones, rest.diagonal(), -np.inf)))
        if rest[pivot, pivot] <= least:
            break
        column = np.where(open_ones, rest[:, pivot], 0) / sqrt(rest[pivot, pivot])
        rest -= np.outer(column, column)
        open_ones[pivot] = False
        columns.append(column)
    return np.stack(columns, 1) if columns else np.zeros((size, 0))


def orthogonal_columns(factor: np.ndarray, sweeps: int = 60) -> np.ndarray:
    """One-sided Jacobi: rotate pairs of columns until all are orthogonal; disjoint pairs turn together."""
    columns = factor.T.copy()
    count = len(columns)
    if count % 2:
        columns = np.vstack([columns, np.zeros(columns.shape[1])])
    ring = np.arange(len(columns))
    for _ in range(sweeps):
        turned = False
        for _ in range(len(ring) - 1):  # a round robin, in which every pair meets once
            a, b = ring[: len(ring) // 2], ring[: len(ring) // 2 - 1 : -1]
            x, y = columns[a], columns[b]
            xx, yy, xy = (x * x).sum(1), (y * y).sum(1), (x * y).sum(1)
            off = np.abs(xy) > 4 * np.finfo(float).eps * np.sqrt(xx * yy)
            if off.any():
                turned = True
                slope = (yy - xx) / (2 * np.where(off, xy, 1))
                tangent = np.where(slope < 0, -1, 1) / (np.abs(slope) + np.hypot(1, slope))
                tangent = np.where(off, tangent, 0)[:, None]
                cosine = 1 / np.hypot(1, tangent)
                columns[a], columns[b] = cosine * (x - tangent * y), cosine * (y + tangent * x)
            ring = np.concatenate([ring[:1], ring[-1:], ring[1:-1]])
        if not turned:
            break
    return columns[np.argsort(-(columns * columns).sum(1), kind="stable")][:count].T


def on_grid(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Keys and vectors, as matrices of whole numbers, of up to ``ROWS`` rows at a time that aren't left out."""
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS):
            part = batch.slice(start, ROWS)
            part = part.filter(pc.equal(pc.list_value_length(part.column("vector")), size))
            entries = part.column("vector").flatten().cast(pa.float64()).to_numpy(zero_copy_only=False).reshape(-1, size)
            usable = (np.abs(entries) < FAR).all(1)
            if usable.any():
                yield part.column("key").filter(pa.array(usable)), np.floor(GRID * entries[usable]).astype(np.int64) + SHIFT


def exact_sums(vectors: DataFrame, size: int, products: Callable[[np.ndarray], np.ndarray], width: int) -> np.ndarray:
    """Sums over all rows of what products makes of each matrix: width whole numbers, as Python integers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(width, object)
        for _, block in on_grid(batches, size):
            total += products(block).reshape(-1)
        place = np.flatnonzero(total)
        # Two columns of 40 bits and more hold a sum that may be beyond 64 bits.
        high, low = [int(v) >> 40 for v in total[place]], [int(v) & (1 << 40) - 1 for v in total[place]]
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(high, pa.int64()), pa.array(low, pa.int64())], names=["place", "high", "low"])

    found = vectors.mapInArrow(run, "place long, high long, low long").groupBy("place").agg(F.sum("high").alias("high"), F.sum("low").alias("low"))
    sums = np.zeros(width, object)
    for row in found.collect():  # as many rows as the sums are wide
        sums[row["place"]] = (row["high"] << 40) + row["low"]
    return sums


def fit(vectors: DataFrame, count: int) -> Whitening | None:
    """Fit up to count components to all rows (key, vector); None if there are none to fit to."""
    length = F.size("vector").alias("size")
    common = vectors.where(length > 0).groupBy(length).count().orderBy(F.desc("count"), F.desc("size")).first()
    if common is None:
        return None
    size = common["size"]
    n, *sums = exact_sums(vectors, size, lambda block: np.array([len(block), *block.sum(0).tolist()], object), size + 1)
    if not n:
        return None
    middle = np.array([s // n for s in sums], np.int64)

    def scatter(block: np.ndarray) -> np.ndarray:
        centred = block - middle
        if np.abs(centred).max(initial=0) < 1 << 20:  # products and their sums are whole numbers below 2**53
            centred = centred.astype(float)
            return (centred.T @ centred).astype(np.int64).astype(object)
        return centred.astype(object).T @ centred.astype(object)

    # Vectors are centred on whole numbers, which leaves less than one unit; that is taken off exactly.
    products = exact_sums(vectors, size, scatter, size * size).reshape(size, size)
    left = np.array([s - n * int(m) for s, m in zip(sums, middle)], object)
    exact = n * products - np.outer(left, left)
    covariance = np.array([[int(v) / (n * n) for v in row] for row in exact], float)
    columns = orthogonal_columns(pivoted_cholesky(covariance))
    eigenvalues = (columns * columns).sum(0)
    kept = np.flatnonzero(eigenvalues > 0)[:count]
    return Whitening(n, np.array(sums, np.int64), eigenvalues[kept], columns[:, kept] / np.sqrt(eigenvalues[kept]), float(covariance.trace()))


def identity_error(vectors: DataFrame, fitted: Whitening) -> float:
    """The largest entry by which the covariance of the whitened vectors differs from the identity."""
    size = len(fitted.eigenvalues)

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, second = np.zeros(size), np.zeros((size, size))
        for _, block in on_grid(batches, len(fitted.sums)):
            w = fitted.whitened(block)
            first += w.sum(0)
            second += w.T @ w
        values = np.concatenate([first, second.reshape(-1)])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(values))), pa.array(values)], names=["place", "value"])

    found = vectors.mapInArrow(moments, "place long, value double").groupBy("place").agg(F.sum("value").alias("value")).collect()
    values = np.zeros(size + size * size)
    for row in found:
        values[row["place"]] = row["value"]
    mean = values[:size] / fitted.n
    return float(np.abs(values[size:].reshape(size, size) / fitted.n - np.outer(mean, mean) - np.eye(size)).max(initial=0))


def whiten(vectors: DataFrame, count: int = 32, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """One row per vector and component: key, component (from 1), n, deviation, whitened, explained and identity_error.

    deviation is the exact sum over all dimensions of (n * x - sum)**2, or null beyond 64 bits;
    explained is the component's share of the whole variance.
    """
    schema = "key {}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    schema = schema.format(vectors.schema[key].dataType.simpleString())
    vectors = vectors.select(F.col(key).alias("key"), F.col(vector).alias("vector"))
    fitted = fit(vectors, count)
    if fitted is None:
        return vectors.sparkSession.createDataFrame([], schema).withColumnRenamed("key", key)
    error = identity_error(vectors, fitted)
    size, explained = len(fitted.eigenvalues), fitted.eigenvalues / (fitted.total_variance or 1)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, block in on_grid(batches, len(fitted.sums)):
            middle = fitted.sums // fitted.n
            near, left = block - middle, fitted.sums - middle * fitted.n
            apart = fitted.n * near.astype(float) - left
            if (apart * apart).sum(1).max(initial=0) < 2.0**62:
                exact = fitted.n * near - left
                deviation = pa.array((exact * exact).sum(1))
            else:
                exact = [sum((fitted.n * int(v) - int(r)) ** 2 for v, r in zip(row, left)) for row in near]
                deviation = pa.array([v if v < 1 << 63 else None for v in exact], pa.int64())
            count = len(block)
            which = pa.array(np.repeat(np.arange(count), size))
            columns = [
                keys.take(which),
                pa.array(np.tile(np.arange(1, size + 1, dtype=np.int32), count)),
                pa.array(np.full(count * size, fitted.n)),
                deviation.take(which),
                pa.array(fitted.whitened(block).reshape(-1)),
                pa.array(np.tile(explained, count)),
                pa.array(np.full(count * size, error)),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=["key", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return vectors.mapInArrow(rows, schema).withColumnRenamed("key", key)
