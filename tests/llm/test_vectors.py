"""Whitening and clustering against plain numpy, on vectors made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from loanbook.llm import whitening
from loanbook.llm.clustering import cluster_vectors
from loanbook.llm.whitening import bound_below, eigenpairs_between, eigenvalues_above, identity_error, leading_eigenpairs, whiten

VECTORS = "vec_id long, vector array<long>, cluster string, n int"


def frame(spark, rows):
    return spark.createDataFrame([(i, None if v is None else [None if x is None else int(x) for x in v], "x", 0) for i, v in rows], VECTORS).repartition(3)


def symmetric(values, seed=1):
    axes = np.linalg.qr(np.random.default_rng(seed).standard_normal((len(values), len(values))))[0]
    return axes @ np.diag(np.array(values, float)) @ axes.T


@pytest.mark.parametrize("values", [
    np.arange(60) + 1.0, [5, 5, 5, 4.999999, 1, 1, 0, 0], [1e9, 3, 2, 1e-4], [7], np.r_[np.full(30, 2.0), 1.99999 * np.ones(30)], 1 + 1e-6 * np.arange(64),
])
def test_contour_finds_the_largest_eigenpairs(values):
    matrix = symmetric(values)
    for count in (1, 3, 8, 40):
        found, axes = leading_eigenpairs(matrix, count)
        expected = np.sort(values)[::-1][:count]
        expected = expected[expected > 1e-12 * sum(values)]
        np.testing.assert_allclose(found, expected, rtol=1e-9, atol=1e-12 * max(values))
        np.testing.assert_allclose(axes.T @ axes, np.eye(len(found)), atol=1e-9)
        np.testing.assert_allclose(matrix @ axes, axes * found, atol=1e-11 * max(values))


def test_inertia_counts_and_single_intervals():
    values = np.array([9.0, 7, 7, 3, 1, -2])
    matrix = symmetric(values)
    assert [eigenvalues_above(matrix, b) for b in (10, 8, 5, 2, 0, -3)] == [0, 1, 3, 4, 5, 6]
    assert 9 < bound_below(matrix, 0) < 9.1 and 2.9 < bound_below(matrix, 4) < 3
    np.testing.assert_allclose(eigenpairs_between(matrix, 2, 8, 3)[0], [3, 7, 7])
    with pytest.raises(ArithmeticError):
        eigenpairs_between(matrix, 2, 8, 4)


def test_whitened_vectors_equal_plain_ones(spark):
    x = (np.random.default_rng(4).standard_normal((500, 12)) @ np.diag(np.arange(12) + 1) * 300 + 100_000).astype(np.int64)
    odd = [(900, None), (901, [1, None]), (902, [5, 5]), (903, [])]
    white, values, total, n = whiten(frame(spark, [*enumerate(x), (3, x[3]), *odd]), 5)
    x = np.vstack([x, x[3]])
    spread = np.cov(x.T, bias=True)
    expected, axes = np.linalg.eigh(spread)
    expected, axes = expected[::-1][:5], axes[:, ::-1][:, :5]
    assert n == 501 and total == pytest.approx(np.trace(spread), rel=1e-12)
    np.testing.assert_allclose(values, expected, rtol=1e-10)
    rows = white.collect()
    assert len(rows) == 501
    plain = (x - x.mean(axis=0)) @ axes / np.sqrt(expected)
    got = {r.vec_id: r.whitened for r in rows}
    signs = np.sign([got[0][i] * plain[0, i] for i in range(5)])
    np.testing.assert_allclose([got[i] for i in range(500)], plain[:500] * signs, atol=1e-8)
    sums = x.sum(axis=0).tolist()
    assert all(r.deviation == sum((501 * int(a) - b) ** 2 for a, b in zip(x[r.vec_id], sums)) for r in rows)
    assert identity_error(white, 5) < 1e-9


def test_whitening_of_few_or_equal_vectors(spark):
    assert whiten(frame(spark, []), 3)[0].count() == 0
    white, values, total, n = whiten(frame(spark, [(1, [3, 4]), (2, [3, 4])]), 3)
    assert [(r.vec_id, r.deviation, r.whitened) for r in white.orderBy("vec_id").collect()] == [(1, 0, []), (2, 0, [])] and (len(values), total, n) == (0, 0.0, 2)
    white, values, _, _ = whiten(frame(spark, [(1, [0, 2**40]), (2, [0, -(2**40)])]), 3)
    assert len(values) == 1 and {r.deviation for r in white.collect()} == {whitening.LONGEST} and {abs(r.whitened[0]) for r in white.collect()} == {1.0}


def plain_clusters(x, starts, rounds):
    points = np.array(starts, np.int64)
    for nth in range(rounds + 1):
        apart = ((x[:, None, :] - points[None]) ** 2).sum(axis=2)
        nearest = apart.argmin(axis=1)  # the first of equals
        if nth < rounds:
            for c in np.unique(nearest):
                own = x[nearest == c]
                points[c] = own.sum(axis=0) // len(own)
    return nearest, apart.min(axis=1), points


@pytest.mark.parametrize("spread, clusters", [(3, 12), (60, 25), (60, 2), (1, 1)])
def test_clusters_equal_plain_ones(spark, spread, clusters):
    draw = np.random.default_rng(clusters)
    # Few values, so there are many ties; every tenth vector is the same, and two first centroids are equal.
    x = draw.integers(-spread, spread + 1, (800, 4)) + 40 * draw.integers(0, 3, (800, 1))
    x[::10] = x[0]
    starts = [x[0], *x[: clusters - 1]]
    found, points = cluster_vectors(frame(spark, enumerate(x)), [list(map(int, s)) for s in starts], 4)
    nearest, distance, expected = plain_clusters(x, starts, 4)
    rows = sorted(found.collect())
    assert [(r.cluster, r.distance) for r in rows] == list(zip(nearest.tolist(), distance.tolist()))
    np.testing.assert_array_equal(points, expected)


def test_clusters_of_nothing(spark):
    assert cluster_vectors(frame(spark, []), [], 3)[0].count() == 0
    assert cluster_vectors(frame(spark, []), [[1, 2]], 3)[0].count() == 0
