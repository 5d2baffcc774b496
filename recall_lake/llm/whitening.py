"""Whitening of embeddings: rotate them to uncorrelated directions of unit variance.

Entries are first put on an integer grid, so that counts, sums and distances to
the mean are exact whatever the order in which tasks deliver them.  The vectors
are read once for their sums and once for their scatter around the mean.  What
reaches the driver has the size of the scatter matrix, not of the table.

The components come from the scatter matrix in two steps.  A Cholesky
factorisation with pivoting writes it as ``L L'`` and stops at its rank.
One-sided Jacobi rotations then make the columns of ``L`` orthogonal: their
squared norms are the eigenvalues and their directions the components.  Working
on the factor keeps small eigenvalues accurate, because the matrix is never
squared.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COMPONENTS = 8
# An entry c becomes floor(GRID * c) + OFFSET.
GRID = 1024
OFFSET = 100_000
EPSILON = np.finfo(float).eps


@dataclass(frozen=True)
class Whitening:
    """A fitted rotation: ``sums`` per dimension over ``n`` vectors, and the components as columns."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    def from_mean(self, grid: np.ndarray) -> np.ndarray:
        """n times the distance of each vector to the mean, in whole numbers."""
        if self.n * float(np.abs(grid).max(initial=0)) >= 2.0**62:
            return self.n * grid.astype(object) - self.sums
        return self.n * grid - self.sums

    def whiten(self, grid: np.ndarray) -> np.ndarray:
        return (self.from_mean(grid).astype(float) / self.n) @ self.components / np.sqrt(self.variances)


def on_grid(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Which rows hold a usable vector, and those vectors as whole numbers, one a row.

    Null and empty vectors and those with a null, infinite or NaN entry are not
    usable.  Vectors of different lengths are an error.
    """
    lengths = np.asarray(column.value_lengths().fill_null(0))
    usable = lengths > 0
    if not usable.any():
        return usable, np.empty((0, 0), np.int64)
    if len(set(lengths[usable])) > 1:
        raise ValueError("embeddings differ in length")
    values = column.filter(pa.array(usable)).flatten().to_numpy(zero_copy_only=False).astype(float)
    values = values.reshape(-1, lengths[usable][0])
    finite = np.isfinite(values).all(axis=1)
    usable[usable] = finite
    scaled = np.floor(values[finite] * GRID)
    if np.abs(scaled).max(initial=0) >= 2.0**62:
        raise ValueError("an embedding holds an entry beyond the range of the integer grid")
    return usable, scaled.astype(np.int64) + OFFSET


def fit(vectors: DataFrame, vector_col: str = "embedding", components: int = COMPONENTS) -> Whitening | None:
    """Learn the components of all usable vectors; None without any."""
    column = vectors.select(vector_col)
    counted = column.mapInArrow(_sums, "place int, total long, n long").groupBy("place")
    places = counted.agg(F.sum("total").alias("total"), F.sum("n").alias("n")).orderBy("place").collect()
    if not places:
        return None
    if len({row.n for row in places}) > 1:
        raise ValueError("embeddings differ in length")
    sums = np.array([row.total for row in places], np.int64)
    centre = Whitening(places[0].n, sums, np.eye(len(sums)), np.ones(len(sums)), 0.0)
    covariance = _second_moments(column, centre.whiten, len(sums)) / centre.n
    directions, variances = principal_components(covariance)
    return Whitening(centre.n, sums, directions[:, :components], variances[:components], float(np.trace(covariance)))


def whiten(
    vectors: DataFrame, components: int = COMPONENTS, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """Every usable vector along the components of largest variance, one row per vector and component.

    Returns ``vec_id, component, n, deviation, whitened, explained,
    identity_error``: the component's number from 1, the number of vectors, the
    exact squared distance to the mean times n squared, the whitened value, the
    component's share of all variance, and how far the covariance of the whitened
    values is from the identity at most.  Unusable vectors (see ``on_grid``) are
    left out, repeated rows count each, and other columns are ignored.  There are
    no more components than directions in which the vectors vary, so equal
    vectors and an empty table give no rows.
    """
    model = fit(vectors, vector_col, components)
    id_type = vectors.schema[id_col].dataType.simpleString()
    schema = f"vec_id {id_type}, deviation string, whitened array<double>"
    if model is None or not model.variances.size:
        turned = vectors.sparkSession.createDataFrame([], schema)
        explained, error, n = [0.0], 0.0, 0
    else:
        turned = vectors.select(id_col, vector_col).mapInArrow(_turn(model), schema)
        explained, n = (model.variances / model.total_variance).tolist(), model.n
        # The values are taken from the mean, so their second moments are their covariance.
        moments = _second_moments(vectors.select(vector_col), model.whiten, len(explained))
        error = float(np.abs(moments / n - np.eye(len(explained))).max())
    return turned.select(
        "vec_id", F.col("deviation").cast("decimal(38,0)").alias("deviation"), F.posexplode("whitened").alias("at", "whitened")
    ).select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.element_at(F.array(*map(F.lit, explained)), F.col("at") + 1).alias("explained"),
        F.lit(error).alias("identity_error"),
    )


def principal_components(covariance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unit eigenvectors as columns and their eigenvalues, largest first, without those of zero."""
    turned = orthogonal_columns(pivoted_cholesky(covariance))
    variances = (turned**2).sum(axis=0)
    order = np.argsort(-variances, kind="stable")
    directions = turned[:, order] / np.sqrt(variances[order])
    # Of the two signs, take the one that makes the largest entry positive.
    largest = np.abs(directions).argmax(axis=0)
    return directions * np.sign(directions[largest, np.arange(len(order))]), variances[order]


def pivoted_cholesky(matrix: np.ndarray) -> np.ndarray:
    """L with ``L L' = matrix`` and one column per rank, rows in the matrix's own order."""
    size = len(matrix)
    left = np.diag(matrix).astype(float)
    factor, least = np.zeros((size, size)), size * EPSILON * left.max(initial=0)
    for rank in range(size):
        pivot = int(left.argmax())
        if left[pivot] <= least:
            return factor[:, :rank]
        column = matrix[:, pivot] - factor[:, :rank] @ factor[pivot, :rank]
        factor[:, rank] = column / np.sqrt(column[pivot])
        factor[left == -np.inf, rank] = 0
        left = left - factor[:, rank] ** 2
        left[pivot] = -np.inf
    return factor


def orthogonal_columns(factor: np.ndarray) -> np.ndarray:
    """Rotate pairs of columns until all are orthogonal; disjoint pairs turn together."""
    size, width = factor.shape
    turned = np.hstack([factor, np.zeros((size, width % 2))])
    seats = np.arange(turned.shape[1])
    half = len(seats) // 2
    while True:
        largest = 0.0
        for _ in range(len(seats) - 1):
            first, second = seats[:half], seats[half:][::-1]
            a, b = turned[:, first], turned[:, second]
            aa, bb, ab = (a * a).sum(axis=0), (b * b).sum(axis=0), (a * b).sum(axis=0)
            scale = np.sqrt(aa * bb)
            skew = np.divide(np.abs(ab), scale, out=np.zeros(half), where=scale > 0)
            turn = skew > size * EPSILON
            largest = max(largest, skew.max())
            ratio = (bb - aa) / np.where(turn, 2 * ab, 1)
            tangent = np.where(turn, np.where(ratio < 0, -1, 1) / (np.abs(ratio) + np.hypot(1, ratio)), 0)
            cosine = 1 / np.hypot(1, tangent)
            turned[:, first], turned[:, second] = cosine * (a - tangent * b), cosine * (b + tangent * a)
            seats[1:] = np.roll(seats[1:], 1)  # every column meets every other once a sweep
        if largest <= size * EPSILON:
            return turned[:, (turned != 0).any(axis=0)]


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per place in the vectors, their number and the sum of their entries."""
    for batch in batches:
        _, grid = on_grid(batch.column(0))
        if len(grid):
            places = pa.array(range(grid.shape[1]), pa.int32())
            total = pa.array(grid.sum(axis=0))
            yield pa.RecordBatch.from_arrays([places, total, pa.array([len(grid)] * len(places))], ["place", "total", "n"])


def _second_moments(column: DataFrame, turn: Callable[[np.ndarray], np.ndarray], size: int) -> np.ndarray:
    """Sum of the products of all pairs of entries of the turned vectors."""
    upper = np.triu_indices(size)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            _, grid = on_grid(batch.column(0))
            if len(grid):
                turned = turn(grid)
                total += turned.T @ turned
        places = [pa.array(place.astype(np.int32)) for place in upper]
        yield pa.RecordBatch.from_arrays([*places, pa.array(total[upper])], ["row", "place", "total"])

    moments = np.zeros((size, size))
    summed = column.mapInArrow(products, "row int, place int, total double").groupBy("row", "place")
    for row, place, total in summed.agg(F.sum("total")).collect():
        moments[row, place] = moments[place, row] = total
    return moments


def _turn(model: Whitening) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def turn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            usable, grid = on_grid(batch.column(1))
            if not len(grid):
                continue
            away = model.from_mean(grid)
            if float(np.abs(away).max()) ** 2 * away.shape[1] >= 2.0**62:
                away = away.astype(object)
            deviation = pa.array([str(total) for total in (away * away).sum(axis=1)])
            whitened = pa.array(list(model.whiten(grid)), pa.list_(pa.float64()))
            ids = batch.column(0).filter(pa.array(usable))
            yield pa.RecordBatch.from_arrays([ids, deviation, whitened], ["vec_id", "deviation", "whitened"])

    return turn
