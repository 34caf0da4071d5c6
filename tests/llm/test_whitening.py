"""Whitening against a plain eigendecomposition. All vectors are made up for the tests."""

from collections import Counter

import numpy as np
import pytest
from clickgraph.llm import whitening as w

SCHEMA = "vec_id long, embedding array<float>, component string, whitened int"


def frame(spark, vectors):
    return spark.createDataFrame([(i, v, "x", i) for i, v in vectors], SCHEMA)


def made_up(n, d, seed=3):
    rng = np.random.default_rng(seed)
    return [(i, [float(x) for x in v]) for i, v in enumerate((rng.normal(size=(n, d)) * np.arange(1, d + 1)).astype(np.float32))]


def test_equals_eigendecomposition(spark):
    vectors = made_up(60, 7)
    odd = [(100, None), (101, [1.0] * 6 + [None]), (102, [float("nan")] * 7), (103, [float("inf")] * 7), (104, [1.0]), (105, [])]
    repeated = [(3, vectors[3][1]), (None, vectors[4][1])]
    rows = w.whitened_coordinates(frame(spark, vectors + odd + repeated), most=5).collect()
    used = vectors + repeated
    x = np.floor(64 * np.array([v for _, v in used], dtype=float))
    values, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    values, directions = values[::-1], directions[:, ::-1]
    want = np.abs((x - x.mean(0)) @ directions[:, :5] / np.sqrt(values[:5]))
    assert Counter(r.vec_id for r in rows) == {i: 5 * k for i, k in Counter(i for i, _ in used).items()}
    of = {i: k for k, (i, _) in enumerate(used)}
    for r in rows:
        k = of[r.vec_id]
        assert abs(r.whitened) == pytest.approx(want[k, r.component - 1], abs=1e-9)
        assert r.explained == pytest.approx(values[r.component - 1] / values.sum(), rel=1e-9)
        assert int(r.deviation) == int(((len(used) * x[k] - x.sum(0)) ** 2).sum())
        assert r.n == len(used) and r.identity_error < 1e-9


def test_repeated_and_missing_variance(spark):
    # Four corners of a square in three dimensions: two equal variances, and one of zero.
    rows = w.whitened_coordinates(frame(spark, [(0, [1.0, 1.0, 5.0]), (1, [-1.0, 1.0, 5.0]), (2, [1.0, -1.0, 5.0]), (3, [-1.0, -1.0, 5.0])])).collect()
    assert len(rows) == 8 and {r.component for r in rows} == {1, 2}
    assert all(r.explained == pytest.approx(0.5) and r.identity_error < 1e-9 for r in rows)


def test_tables_without_variance(spark):
    for vectors in ([], [(1, [1.0, 2.0])], [(1, [1.0, 2.0]), (2, [1.0, 2.0])], [(1, None)]):
        assert w.whitened_coordinates(frame(spark, vectors)).count() == 0


def test_very_large_entries_stay_exact(spark):
    rows = w.whitened_coordinates(frame(spark, [(0, [1e9, 1.0]), (1, [-1e9, 2.0]), (2, [3e30, 4.0])])).collect()
    y = [(64 * 10**9, 64), (-64 * 10**9, 128), (w.LARGEST, 256)]
    sums = [sum(c) for c in zip(*y)]
    assert {r.vec_id: int(r.deviation) for r in rows} == {i: sum((3 * a - s) ** 2 for a, s in zip(v, sums)) for i, v in enumerate(y)}


def test_polynomial_and_roots():
    # (x - 1) (x - 4)^2 (x - 9), scaled so that roots can be told apart.
    shift = 80
    p = np.array([1], dtype=object)
    for root in (1, 4, 4, 9):
        p = np.convolve(p, np.array([-root << shift, 1], dtype=object))
    assert w.largest_roots([int(c) for c in p], 4) == [(9 << shift, 1), (pytest.approx(4 << shift), 2), (1 << shift, 1)]
    assert w.largest_roots([int(c) for c in p], 1) == [(9 << shift, 1)]
    assert w.polynomial_modulo(np.array([[0, 1], [1, 0]], dtype=object), 101).tolist() == [100, 0, 1]
