"""Exact eigenpairs and whitened components against NumPy and exact fractions."""

from __future__ import annotations

import math
import os
from fractions import Fraction

import numpy as np
import pytest

from quotecast.llm import exact_eigen, whitening

SCHEMA = "vec_id long, embedding array<float>, whitened int"


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_components_of_a_table(spark, folder):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    rows = {row.vec_id: row.embedding for row in spark.read.parquet(os.path.join(tables, "embeddings.parquet")).collect()
            if row.embedding is not None and all(x is not None and math.isfinite(x) for x in row.embedding)}
    # The same offset for all components changes nothing.
    scaled = {i: [math.floor(1024 * x) + 100_000 for x in vector] for i, vector in rows.items()}
    n, sums = len(scaled), [sum(column) for column in zip(*scaled.values())]
    centred = {i: np.array([x - Fraction(total, n) for x, total in zip(vector, sums)], float)
               for i, vector in scaled.items()}
    covariance = np.mean([np.outer(v, v) for v in centred.values()], axis=0)
    values, vectors = np.linalg.eigh(covariance)
    values, vectors = values[::-1], vectors[:, ::-1]
    found = whitening.whitened_embeddings(spark, tables).collect()
    assert sorted((row.vec_id, row.component) for row in found) == [(i, c) for i in sorted(scaled) for c in range(1, 9)]
    signs = {}
    for row in found:
        at = row.component - 1
        assert row.n == n and row.identity_error < 1e-9
        assert row.deviation == sum((n * x - total) ** 2 for x, total in zip(scaled[row.vec_id], sums))
        assert math.isclose(row.explained, values[at] / np.trace(covariance), rel_tol=1e-9)
        want = centred[row.vec_id] @ vectors[:, at] / math.sqrt(values[at])
        signs.setdefault(at, math.copysign(1, want * row.whitened))
        assert math.isclose(row.whitened, signs[at] * want, rel_tol=1e-6, abs_tol=1e-6)


@pytest.mark.parametrize("values", [[9, 9, 9, 4, 1, 0], [5], [0, 0], [10**30, 10**30 - 1, 7, 7], [1] * 12])
def test_eigenpairs_with_repeated_and_close_values(spark, values):
    """Householder matrices turn known eigenvalues into full integer matrices."""
    size = len(values)
    normal = np.arange(1, size + 1).astype(object)
    square = int(normal @ normal)
    mirror = square * np.eye(size, dtype=int).astype(object) - 2 * np.multiply.outer(normal, normal)
    matrix = mirror @ np.diag(np.array(values, object)) @ mirror
    roots, basis = exact_eigen.largest_eigenpairs(spark, matrix, 8)
    for root, value in zip(roots, values):
        assert math.isclose(root, value * square ** 2, rel_tol=1e-15)
    assert np.abs(basis @ basis.T - np.eye(len(basis))).max() < 1e-12
    exact = np.array([[Fraction(x) for x in vector] for vector in basis])
    apart = exact @ matrix - np.array([[root * x for x in vector] for root, vector in zip(roots, exact)])
    assert np.abs(apart).max() <= Fraction(max(*values, 1) * square ** 2, 10**12)


def test_odd_vectors(spark):
    """Unusable vectors go; those of another length and components without variance have no values."""
    rows = [(1, [1.0, 0.0, 0.5], 0), (2, [-1.0, 0.0, 0.5], 0), (2, [-1.0, 0.0, 0.5], 0), (None, [1.0, 0.0, 0.5], 0),
            (3, None, 0), (4, [None, 1.0, 1.0], 0), (5, [float("nan")] * 3, 0), (6, [1.0], 0), (7, [], 0)]
    vectors = spark.createDataFrame(rows, SCHEMA)
    fitted = whitening.fit_whitening(vectors)
    made = whitening.whiten(vectors, fitted).collect()
    assert sorted((row.vec_id, row.deviation) for row in made if row.vec_id) == [
        (1, 16 * 1024**2), (2, 16 * 1024**2), (2, 16 * 1024**2), (6, None), (7, None)]
    assert {tuple(map(abs, row.whitened[:1])) + tuple(row.whitened[1:]) for row in made if row.whitened} == {(1.0, None, None)}
    assert whitening.identity_error(whitening.whiten(vectors, fitted), fitted) < 1e-12
    same = vectors.where("vec_id = 2")
    assert all(row.whitened == [None] * 3 and row.deviation == 0
               for row in whitening.whiten(same, whitening.fit_whitening(same)).collect())


def test_table_without_vectors(spark, out_root):
    spark.createDataFrame([(1, None, 0)], SCHEMA).write.parquet(os.path.join(out_root, "embeddings.parquet"))
    assert whitening.whitened_embeddings(spark, out_root).collect() == []
