"""Whitened embeddings against exact arithmetic and a library's eigenvectors."""

from fractions import Fraction

import numpy as np
import pytest

from recall_lake.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, component string, n int"


def vectors(count=300, places=12):
    """Made-up vectors of very different spread in each direction, far from the origin."""
    dice = np.random.default_rng(3)
    spread = dice.normal(size=(places, places)) * np.logspace(1, -2, places)
    return (dice.normal(size=(count, places)) @ spread.T + 5).astype(np.float32)


def test_whitened_values_against_a_library(spark):
    made = vectors()
    rows = [(k, [float(c) for c in vector], "x", 1) for k, vector in enumerate(made)]
    rows += [rows[4], (900, None, "x", 1), (901, [], "x", 1), (902, [1.0] * 11 + [None], "x", 1)]
    rows += [(903, [float("nan")] + [1.0] * 11, "x", 1), (904, [float("inf")] * 12, "x", 1)]
    found = whitening.whiten(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    used = np.vstack([made, made[4:5]]).astype(float)
    grid = np.floor(used * 1024).astype(np.int64) + 100_000
    n, sums = len(grid), grid.sum(axis=0)
    centred = (n * grid - sums) / n
    covariance = centred.T @ centred / n
    values, directions = np.linalg.eigh(covariance)
    values, directions = values[::-1][:8], directions[:, ::-1][:, :8]
    assert len(found) == 8 * n and {row.n for row in found} == {n}
    by_vector = {}
    for row in found:
        by_vector.setdefault(row.vec_id, {})[row.component] = row
    assert set(by_vector) == set(range(300))
    for k, parts in by_vector.items():
        exact = sum((n * int(x) - int(s)) ** 2 for x, s in zip(grid[k], sums))
        expected = np.abs(centred[k] @ directions / np.sqrt(values))
        assert {int(row.deviation) for row in parts.values()} == {exact}
        assert np.allclose([abs(parts[c].whitened) for c in range(1, 9)], expected, rtol=1e-6, atol=1e-8)
    assert np.allclose([by_vector[0][c].explained for c in range(1, 9)], values / np.trace(covariance), rtol=1e-9)
    assert {row.identity_error for row in found}.pop() < 1e-9


def test_distances_beyond_a_long_stay_exact(spark):
    made = [[3e9, 1.0], [-3e9, 2.0], [0.5, 3.0]]
    found = whitening.whiten(spark.createDataFrame([(k, v, "x", 1) for k, v in enumerate(made)], SCHEMA)).collect()
    grid = [[int(np.float32(c) * Fraction(1024)) + 100_000 for c in map(np.float64, v)] for v in np.array(made, np.float32)]
    sums = [sum(column) for column in zip(*grid)]
    exact = {k: sum((3 * x - s) ** 2 for x, s in zip(row, sums)) for k, row in enumerate(grid)}
    assert {row.vec_id: int(row.deviation) for row in found} == exact


@pytest.mark.parametrize("rows", [[], [(1, None, "x", 1)], [(k, [1.0, 2.0], "x", 1) for k in range(3)]])
def test_nothing_that_varies_gives_no_rows(spark, rows):
    assert whitening.whiten(spark.createDataFrame(rows, SCHEMA)).collect() == []


def test_components_of_a_matrix_of_low_rank():
    factor = np.random.default_rng(1).normal(size=(31, 9)) * np.logspace(0, -5, 9)
    directions, variances = whitening.principal_components(factor @ factor.T)
    assert np.allclose(variances, np.linalg.svd(factor, compute_uv=False) ** 2, rtol=1e-4)
    assert np.allclose(directions.T @ directions, np.eye(len(variances)), atol=1e-9)


def test_vectors_of_different_lengths_are_an_error(spark):
    frame = spark.createDataFrame([(1, [1.0, 2.0], "x", 1), (2, [1.0], "x", 1)], SCHEMA).coalesce(1)
    with pytest.raises(Exception, match="differ in length"):
        whitening.whiten(frame)
