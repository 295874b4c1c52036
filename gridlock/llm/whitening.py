"""Whitening: turn vectors into few components without correlation and of variance 1."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlock.llm.treesum import tree_sum
from gridlock.llm.vectors import matrix, usable

#: A direction whose variance is a smaller share of the largest one is rounding noise, not a component.
NOISE = 1e-12


class Whitening(NamedTuple):
    count: int  # vectors it was learned from
    sums: np.ndarray  # per dimension
    components: np.ndarray  # one unit vector per row, by falling variance
    variances: np.ndarray
    total: float  # variance of all dimensions together
    error: float  # largest difference between the covariance of the whitened vectors and the identity


def pivoted_cholesky(scatter: np.ndarray) -> np.ndarray:
    """A factor L with L @ L.T = `scatter`, one column per independent direction; rows keep their order.

    Each step takes the dimension with the most variance left, so the pivoted rows form a triangle.
    """
    left, columns = np.diag(scatter).astype(float), []
    least = NOISE * left.max(initial=0.0)
    while len(columns) < len(left) and left.max() > least:
        at = int(left.argmax())
        column = scatter[:, at] - sum((c * c[at] for c in columns), np.zeros(len(left)))
        column /= np.sqrt(left[at])
        columns.append(column)
        left = left - column * column
        left[at] = 0.0
    return np.array(columns).reshape(-1, len(left)).T


def jacobi(factor: np.ndarray) -> np.ndarray:
    """Rotate pairs of columns until all are orthogonal; the rotated factor keeps L @ L.T.

    An odd number of columns is filled up with one of zeros. A round pairs each column with another one, and all pairs of a round rotate at once.
    """
    n = factor.shape[1] + factor.shape[1] % 2
    columns = np.zeros((factor.shape[0], n))
    columns[:, : factor.shape[1]] = factor
    seats, worst = np.arange(n), 1.0
    while n and worst > 1e-15 * len(columns):
        worst = 0.0
        for _ in range(n - 1):
            i, j = seats[: n // 2], seats[n // 2 :][::-1]
            x, y = columns[:, i], columns[:, j]
            xx, yy, xy = (x * x).sum(axis=0), (y * y).sum(axis=0), (x * y).sum(axis=0)
            size = np.sqrt(xx * yy)
            cosine = np.abs(np.divide(xy, size, out=np.zeros_like(xy), where=size > 0))
            worst = max(worst, float(cosine.max()))
            angle = np.where(cosine > 0, np.arctan2(2 * xy * np.where(xx < yy, -1, 1), np.abs(xx - yy)) / 2, 0)
            columns[:, i], columns[:, j] = np.cos(angle) * x + np.sin(angle) * y, np.cos(angle) * y - np.sin(angle) * x
            seats = np.concatenate([seats[:1], np.roll(seats[1:], 1)])
    return columns


def _total(rows: DataFrame, measure: Callable[[np.ndarray], np.ndarray]) -> np.ndarray | None:
    """The sum over all vectors of what `measure` gives for a matrix of them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [measure(matrix(batch.column("vector"))) for batch in batches if batch.num_rows]
        if parts:
            yield pa.RecordBatch.from_pydict({"key": [0], "part": [TaskContext.get().partitionId()], "vector": [sum(parts).tobytes()]})

    row = tree_sum(rows.select("vector").mapInArrow(run, "key long, part long, vector binary"), "f8").first()
    return None if row is None else np.frombuffer(row.vector)


def fitting(vectors: DataFrame, id: str, vector: str) -> DataFrame:
    """`id` and `vector` of the rows that can be whitened: finite, and of the most frequent length (the longer of equally frequent ones)."""
    rows = usable(vectors, id, vector)
    sizes = rows.groupBy(F.size("vector").alias("size")).agg(F.count("*").alias("n"))
    most = sizes.orderBy(F.desc("n"), F.desc("size")).first()
    return rows.where(F.size("vector") == (most.size if most else 0))


def fit(vectors: DataFrame, components: int = 8, id: str = "vec_id", vector: str = "embedding") -> Whitening:
    """Learn up to `components` components from all vectors.

    The scatter is summed from centred vectors, so that a mean far from zero costs
    no precision. Its triangular factor is small (dimensions by dimensions) and
    is rotated into orthogonal columns, whose squared lengths are the
    variances. Vectors that are null, empty, or hold a null or a component that is not finite take no part, nor
    do rows without id and vectors of a rarer length; repeated rows count each.
    Fewer components come back where the vectors span fewer dimensions, none for an empty table.
    """
    rows = fitting(vectors, id, vector)
    first = _total(rows, lambda x: np.append(x.sum(axis=0), len(x)))
    if first is None:
        return Whitening(0, np.empty(0), np.empty((0, 0)), np.empty(0), 0.0, 0.0)
    sums, count = first[:-1], int(first[-1])
    mean, size = sums / count, len(sums)

    def scatter(x: np.ndarray) -> np.ndarray:
        centred = x - mean
        return (centred.T @ centred).ravel()

    covariance = _total(rows, scatter).reshape(size, size) / count
    columns = jacobi(pivoted_cholesky(covariance))
    variances = (columns**2).sum(axis=0)
    order = np.argsort(-variances)[:components]
    order = order[variances[order] > NOISE * variances.max(initial=0.0)]
    model = Whitening(count, sums, (columns[:, order] / np.sqrt(variances[order])).T, variances[order], float(np.trace(covariance)), 0.0)
    if not len(order):
        return model
    centre = _total(rows, lambda x: whiten(x, model).sum(axis=0)) / count

    def spread(x: np.ndarray) -> np.ndarray:
        centred = whiten(x, model) - centre
        return (centred.T @ centred).ravel()

    found = _total(rows, spread).reshape(len(order), -1) / count
    return model._replace(error=float(np.abs(found - np.eye(len(order))).max()))


def whiten(points: np.ndarray, model: Whitening) -> np.ndarray:
    return (points - model.sums / model.count) @ model.components.T / np.sqrt(model.variances)


def apply(vectors: DataFrame, model: Whitening, id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Whiten every vector: `id`, `vector` and `whitened`, one number per component. Rows that `fit` passes over are left out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                out = whiten(matrix(batch.column("vector")), model)
                cuts = pa.array(np.arange(len(out) + 1) * out.shape[1], pa.int32())
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(cuts, pa.array(out.ravel()))], names=["id", "vector", "whitened"])

    rows = usable(vectors, id, vector).where(F.size("vector") == len(model.sums))
    return rows.mapInArrow(run, "id long, vector array<double>, whitened array<double>")
