"""Whitening against an eigendecomposition of the same covariance."""

import numpy as np
import pytest

from pennant.llm.whitening import grid_points, whiten

SCHEMA = "vec_id long, embedding array<float>, n long, `row id` string, component string"


def frame(spark, vectors):
    return spark.createDataFrame([(i, v, 7, "x", "y") for i, v in vectors], SCHEMA).repartition(3)


def expected(vectors, scale=256):
    """Integer points, and eigenvalues and vectors of the covariance of the different ones."""
    points = {i: np.floor(scale * np.array(v, np.float32).astype(float)).astype(int) for i, v in vectors}
    fit = np.unique(np.array(list(points.values())), axis=0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    return points, fit, values[::-1], axes[:, ::-1]


def check(rows, vectors, components):
    points, fit, values, axes = expected(vectors)
    n, sums = len(fit), fit.sum(axis=0)
    signs = {}
    for r in rows:
        c = r.component - 1
        assert r.n == n
        assert r.deviation == int(((n * points[r.vec_id].astype(object) - sums) ** 2).sum())
        assert r.explained == pytest.approx(values[c] / values.sum(), rel=1e-9)
        assert r.identity_error < 1e-9
        exact = (points[r.vec_id] - sums / n) @ axes[:, c] / np.sqrt(values[c])
        if abs(exact) > 1e-6:
            signs.setdefault(c, set()).add(np.sign(exact) == np.sign(r.whitened))
        assert abs(r.whitened) == pytest.approx(abs(exact), abs=1e-8)
    assert all(len(s) == 1 for s in signs.values())
    assert sorted((r.vec_id, r.component) for r in rows) == sorted((i, c) for i, _ in vectors for c in range(1, components + 1))


def test_equals_eigendecomposition(spark):
    rng = np.random.default_rng(1)
    mixing = rng.normal(size=(8, 8)) * np.geomspace(3, 0.05, 8)
    vectors = [(i, (rng.normal(size=8) @ mixing.T + 5).tolist()) for i in range(400)]
    vectors += [(1000 + i, vectors[0][1]) for i in range(200)]  # copies count once in the fit
    check(whiten(frame(spark, vectors), "vec_id", "embedding").collect(), vectors, 4)


def test_directions_without_variance_have_no_component(spark):
    rng = np.random.default_rng(2)
    vectors = [(i, [a, 3.0, a, 2 * b, b]) for i, (a, b) in enumerate((rng.integers(-40, 40, (50, 2)) / 16).tolist())]
    check(whiten(frame(spark, vectors), "vec_id", "embedding").collect(), vectors, 2)


def test_unusable_vectors_take_no_part_and_repeated_rows_stay(spark):
    good = [(1, [1.0, 2.0]), (2, [3.0, 1.0]), (2, [3.0, 1.0]), (None, [0.0, 5.0])]
    bad = [(3, None), (4, [1.0, None]), (5, [float("nan"), 1.0]), (6, [float("inf"), 1.0]), (7, [1e30, 0.0]), (8, [1.0]), (9, [])]
    rows = whiten(frame(spark, good + bad), "vec_id", "embedding").collect()
    assert sorted(str(r.vec_id) for r in rows) == ["1", "1", "2", "2", "2", "2", "None", "None"]
    assert {r.n for r in rows} == {3}


def test_nothing_to_whiten(spark):
    assert whiten(frame(spark, []), "vec_id", "embedding").count() == 0
    assert whiten(frame(spark, [(1, [1.0, 2.0]), (2, [1.0, 2.0])]), "vec_id", "embedding").count() == 0


def test_negative_zero_and_rounding_down(spark):
    points = grid_points(frame(spark, [(1, [-0.0, -0.001, 0.999])]), "embedding").first()["grid point"]
    assert points == [0, -1, 255]
