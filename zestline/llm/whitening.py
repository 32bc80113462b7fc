"""Whitening of embeddings by covariances that are recovered from variances.

The variance of a sum tells the covariance of its terms:
``2 cov(a, b) = var(a + b) - var(a) - var(b)``. So every task adds up squares only,
one for each dimension and one for each pair of dimensions. The entries are whole
numbers and are centred at a whole number near the mean first, which makes these
sums exact whatever the order of the rows; only the finished covariances are
rounded. They form a matrix of the size of the dimensions, never of the rows,
whose eigenvectors whiten the vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zestline.llm.vectors import finite_vectors, matrices

SCALE, SHIFT = 64, 1_000_000  # entries become floor(SCALE * entry) + SHIFT
LARGEST = 1e5  # greater entries would not leave room for exact sums of squares
ROWS_AT_ONCE = 4096  # squares of so many rows are added before the sums leave 64-bit numbers


def fixed_point(vectors: np.ndarray) -> np.ndarray:
    return np.floor(SCALE * vectors).astype(np.int64) + SHIFT


@dataclass
class Whitening:
    """What whitens a fixed-point vector: subtract the mean, multiply by ``directions``."""

    count: int
    centre: np.ndarray  # a whole number near each dimension's mean
    left: np.ndarray  # the sum of every dimension once that number is subtracted, exact
    directions: np.ndarray  # unit eigenvectors over the square root of their eigenvalues, as columns
    explained: np.ndarray  # each component's share of the whole variance

    def whitened(self, entries: np.ndarray) -> np.ndarray:
        return ((entries - self.centre) - self.left / self.count) @ self.directions

    def deviations(self, entries: np.ndarray) -> pa.Array:
        """Sum of (count * entry - sum)^2 over the dimensions, exact; NULL where a 64-bit number can't hold it."""
        apart = self.count * (entries - self.centre) - self.left
        too_large = (apart.astype(float) ** 2).sum(axis=1) >= 2.0 ** 63 * (1 - 1e-12)
        return pa.array((apart * apart).sum(axis=1), mask=too_large)


def _totals(rows: DataFrame, part: str, measure) -> dict[int, int]:
    """Sum over all rows of the whole numbers that ``measure`` gives for a matrix of rows, by their place."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, vectors in matrices(batches):
            for start in range(0, len(vectors), ROWS_AT_ONCE):
                own = measure(fixed_point(vectors[start:start + ROWS_AT_ONCE]))
                yield pa.record_batch([pa.array(np.arange(len(own))), pa.array(own)], names=["place", part])

    summed = rows.select("vector").mapInArrow(run, f"place long, {part} long").groupBy("place") \
        .agg(F.sum(F.col(part).cast("decimal(38,0)")).alias(part))
    return {row.place: int(row[part]) for row in summed.collect()}  # as many rows as there are pairs of dimensions


def squares_of_sums(entries: np.ndarray) -> np.ndarray:
    """Sums over the rows of (a_i + a_j)^2 for every i <= j, row by row of the upper triangle; i = j gives 4 a_i^2."""
    return np.concatenate([((entries[:, i:] + entries[:, i, None]) ** 2).sum(axis=0) for i in range(entries.shape[1])])


def fit_whitening(rows: DataFrame, components: int) -> Whitening | None:
    """Fit to all rows of (vec_id, vector); None without rows or without any variance."""
    sums = _totals(rows, "total", lambda entries: np.append(entries.sum(axis=0), len(entries)))
    if not sums:
        return None
    size = len(sums) - 1
    count, total = sums[size], [sums[at] for at in range(size)]
    centre = np.array([round(own / count) for own in total], np.int64)
    squares = _totals(rows, "squares", lambda entries: squares_of_sums(entries - centre))
    i, j = np.triu_indices(size)
    left = np.array([own - count * int(near) for own, near in zip(total, centre)], object)
    # count^2 times the variance of a_i + a_j, exact
    spread = count * np.array([squares[at] for at in range(len(i))], object) - (left[i] + left[j]) ** 2
    own = spread[i == j] // 4
    crossed = spread - own[i] - own[j]
    covariance = np.zeros((size, size))
    covariance[i, j] = covariance[j, i] = [value / (2 * count * count) for value in crossed.tolist()]
    values, vectors = np.linalg.eigh(covariance)
    real = np.flatnonzero(values > max(values.max(), 0) * size * np.finfo(float).eps)[::-1][:components]
    return Whitening(count, centre, left.astype(np.int64), vectors[:, real] / np.sqrt(values[real]),
                     values[real] / np.trace(covariance)) if len(real) else None


def identity_error(rows: DataFrame, model: Whitening) -> float:
    """The largest difference between the covariance of the whitened rows and the identity."""
    shared = rows.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for _, vectors in matrices(batches):
            own = shared.value.whitened(fixed_point(vectors))
            total = total + own.T @ own  # the whitened entries are centred already
        if not np.isscalar(total):
            yield pa.record_batch([pa.array(np.arange(total.size)), pa.array(total.reshape(-1))], names=["place", "total"])

    sums = rows.select("vector").mapInArrow(run, "place long, total double").groupBy("place").agg(F.sum("total").alias("total"))
    size = model.directions.shape[1]
    return max(abs(row.total / model.count - (row.place % (size + 1) == 0)) for row in sums.collect())


def whiten(table: DataFrame, components: int = 32, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """Project every vector on the first principal components, each scaled to variance one.

    Returns a row for each vector and component: vec_id, component (from 1, by
    falling variance), n (the number of vectors), deviation (the exact sum over
    dimensions of (n * x - sum of x)^2, NULL beyond 64 bits), whitened, explained
    (the component's share of the variance) and identity_error (how far the
    covariance of the whitened vectors is from the identity, one value for all).
    An entry c counts as the whole number x = floor(64 c) + 1,000,000.

    Vectors that are NULL or empty, hold NULL or non-finite entries or entries above
    100,000, or have an unusual length give no rows. Repeated rows count and return
    each. Directions without variance are no components, so vectors that are all
    equal give no rows, and neither does an empty table.
    """
    rows = finite_vectors(table, id_column, vector_column, largest=LARGEST)
    model = fit_whitening(rows, components)
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double"
    if model is None:
        return table.sparkSession.createDataFrame([], f"{schema}, identity_error double")
    shared = table.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted = shared.value
        size = len(fitted.explained)
        for part, vectors in matrices(batches, entries=1 << 18):
            entries = fixed_point(vectors)
            row, component = np.divmod(np.arange(len(entries) * size), size)
            yield pa.record_batch([
                part.column("vec_id").take(pa.array(row)), pa.array((component + 1).astype(np.int32)),
                pa.array(np.full(len(row), fitted.count)), fitted.deviations(entries).take(pa.array(row)),
                pa.array(fitted.whitened(entries).reshape(-1)), pa.array(fitted.explained[component])],
                names=["vec_id", "component", "n", "deviation", "whitened", "explained"])

    return rows.select("vec_id", "vector").mapInArrow(run, schema).withColumn("identity_error", F.lit(identity_error(rows, model)))
