"""Whitening embeddings: directions without correlation, each scaled to unit variance.

Two passes over the vectors give their mean and the scatter around it. A
pivoted Cholesky factor of that matrix, whose columns one-sided Jacobi rotations
make orthogonal, gives the principal directions: the norms of the rotated
columns are the roots of the eigenvalues. The product with the factor's own
transpose is never formed again, so small eigenvalues keep their digits.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LIMIT = float(1 << 40)


def fixed_point(vector: Column, scale: int, shift: int) -> Column:
    """Vectors of whole numbers: every entry times ``scale``, rounded down, plus ``shift``.

    Null for a null vector and for one that holds a null or non-finite entry.
    Entries beyond 2^40 in size after scaling are cut to that.
    """
    wide = F.transform(vector, lambda x: x.cast("double") * scale)
    whole = F.forall(wide, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    clipped = F.transform(wide, lambda x: F.floor(F.greatest(F.least(x, F.lit(LIMIT)), F.lit(-LIMIT))) + shift)
    return F.when(whole, clipped)


class Whitening(NamedTuple):
    """What the vectors have in common. ``directions`` has a column per component, by falling variance."""

    n: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    total_variance: float


def factor(matrix: np.ndarray) -> np.ndarray:
    """Pivoted Cholesky: L with L L' = ``matrix``, triangular but for the order of its rows, without columns of zero."""
    rest, columns = matrix.copy(), []
    least = len(matrix) * np.finfo(float).eps * matrix.diagonal().max(initial=0)
    for _ in range(len(matrix)):
        pivot = rest.diagonal().argmax()
        if rest[pivot, pivot] <= least:
            break
        column = rest[:, pivot] / np.sqrt(rest[pivot, pivot])
        columns.append(column)
        rest -= np.outer(column, column)
        rest[pivot] = rest[:, pivot] = 0
    return np.array(columns).T.reshape(len(matrix), len(columns))


def orthogonal_columns(matrix: np.ndarray, sweeps: int = 60) -> np.ndarray:
    """Rotate the columns against each other until all are orthogonal (one-sided Jacobi).

    Each step rotates disjoint pairs at once; a sweep meets every pair.
    """
    columns = matrix.shape[1]
    rotated = np.c_[matrix, np.zeros((len(matrix), columns % 2))]
    seats = np.arange(rotated.shape[1])
    for _ in range(sweeps if columns > 1 else 0):
        still = True
        for _ in range(len(seats) - 1):
            one, two = seats[: len(seats) // 2], seats[len(seats) // 2 :][::-1]
            p, q = rotated[:, one], rotated[:, two]
            a, b, c = (p * p).sum(0), (q * q).sum(0), (p * q).sum(0)
            turn = np.abs(c) > 1e-15 * np.sqrt(a * b)
            still &= not turn.any()
            slope = (b - a) / np.where(turn, 2 * c, 1)
            tangent = np.where(turn, np.where(slope < 0, -1, 1) / (np.abs(slope) + np.hypot(1, slope)), 0)
            cosine = 1 / np.hypot(1, tangent)
            rotated[:, one], rotated[:, two] = cosine * (p - tangent * q), cosine * (q + tangent * p)
            seats = np.r_[seats[0], seats[-1], seats[1:-1]]
        if still:
            break
    return rotated[:, :columns]


def _add_up(vectors: DataFrame, measure: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum over all vectors of the matrix that ``measure`` gives for a block of them.

    Tasks add up their own blocks first, then each row of the matrix is added
    up over the tasks, so no task and not the driver holds more than one matrix.
    """

    def within(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            for start in range(0, batch.num_rows, 4096):
                total = total + measure(as_matrix(batch.column(0)[start : start + 4096]))
        if np.ndim(total):
            yield pa.RecordBatch.from_pydict({"row": range(len(total)), "value": list(total)}, schema)

    def across(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for row, values in zip(batch.column(0).to_pylist(), as_matrix(batch.column(1))):
                total[row] = total.get(row, 0) + values
        yield pa.RecordBatch.from_pydict({"row": list(total), "value": list(total.values())}, schema)

    schema = pa.schema([("row", pa.int64()), ("value", pa.list_(pa.int64() if kind == "bigint" else pa.float64()))])
    ddl = f"row bigint, value array<{kind}>"
    return as_matrix(vectors.mapInArrow(within, ddl).repartition("row").mapInArrow(across, ddl).orderBy("row").toArrow().column("value").combine_chunks())


def as_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Vectors of equal length as the rows of a matrix."""
    values = vectors.flatten().to_numpy()
    return values.reshape(len(vectors), len(values) // max(1, len(vectors)))


def fit(rows: DataFrame, vector_col: str = "vector", components: int = 8) -> Whitening:
    """Learn from all vectors of whole numbers in ``vector_col``, which have one length.

    Directions without variance are left out, so there may be fewer than
    ``components``; none without vectors.
    """
    vectors = rows.select(vector_col)
    sums = _add_up(vectors, lambda block: np.c_[block.sum(0), np.full(block.shape[1], len(block))].T, "bigint")
    if not sums.size:
        return Whitening(0, np.empty(0, np.int64), np.empty((0, 0)), np.empty(0), 0.0)
    n, mean = int(sums[1, 0]), sums[0] / sums[1]
    covariance = _add_up(vectors, lambda block: (block - mean).T @ (block - mean), "double") / n
    rotated = orthogonal_columns(factor(covariance))
    variances = (rotated * rotated).sum(0)
    first = np.argsort(-variances)[:components]
    directions = rotated[:, first] / np.sqrt(variances[first])
    directions *= np.where(np.take_along_axis(directions, np.abs(directions).argmax(0)[None], 0) < 0, -1, 1) if len(first) else 1
    return Whitening(n, sums[0], directions, variances[first], float(covariance.trace()))


def _whitened(block: np.ndarray, model: Whitening) -> np.ndarray:
    return (block - model.sums / model.n) @ (model.directions / np.sqrt(model.variances))


def whiten(model: Whitening, vector_col: str = "vector") -> Column:
    """Column ``array<double>`` with each vector's value in every component."""

    @F.arrow_udf("array<double>")
    def values(vectors: pa.Array) -> pa.Array:
        found = _whitened(as_matrix(vectors), model)
        return pa.ListArray.from_arrays(np.arange(len(found) + 1, dtype=np.int32) * found.shape[1], found.ravel())

    return values(F.col(vector_col))


def deviation(model: Whitening, vector_col: str = "vector") -> Column:
    """Column with the exact squared distance of n times each vector from the sum of all; null beyond 64 bits."""
    low = model.sums // max(1, model.n)
    left = model.sums - model.n * low  # n x - sums = n (x - low) - left

    @F.arrow_udf("bigint")
    def squares(vectors: pa.Array) -> pa.Array:
        near = as_matrix(vectors) - low
        exact = near if np.abs(near).max(initial=0) < 1 << 24 else near.astype(object)  # whose squares add up within 64 bits
        ones = np.array(left, dtype=object if model.n >= 1 << 24 else np.int64)
        sums = [model.n**2 * int(a) - 2 * model.n * int(b) for a, b in zip((exact * exact).sum(1), (exact * ones).sum(1))]
        fixed = sum(int(x) ** 2 for x in left)
        return pa.array([value if (value := total + fixed) < 1 << 63 else None for total in sums], pa.int64())

    return squares(F.col(vector_col))


def identity_error(rows: DataFrame, model: Whitening, vector_col: str = "vector") -> float:
    """How far the covariance of the whitened vectors is from the identity: the largest difference of any entry."""

    def products(block: np.ndarray) -> np.ndarray:
        values = np.c_[_whitened(block, model), np.ones(len(block))]
        return values.T @ values

    if not len(model.variances):
        return 0.0
    sums = _add_up(rows.select(vector_col), products, "double") / model.n
    return float(np.abs(sums[:-1, :-1] - np.outer(sums[-1, :-1], sums[-1, :-1]) - np.eye(len(sums) - 1)).max())
