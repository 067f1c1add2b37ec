"""Whitened vectors against a plain eigendecomposition."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from postlake.llm.whitening import bidiagonalise, fixed_point, squares, whiten


def frame(spark, x):
    return spark.createDataFrame([(k, [int(c) for c in row], "n") for k, row in enumerate(x)], "vec_id long, embedding array<long>, n string").repartition(3)


def check(spark, x, most):
    """Compare with numpy up to signs and turns within equal variances; returns how many components were found."""
    got = sorted(whiten(frame(spark, x), most=most).collect())
    assert [r.vec_id for r in got] == list(range(len(x)))
    n, sums = len(x), x.sum(0)
    assert [int(r.deviation) for r in got] == [sum((n * int(c) - int(s)) ** 2 for c, s in zip(row, sums)) for row in x]
    white, mid = np.array([r.whitened for r in got]), x - x.mean(0)
    values = np.linalg.eigvalsh(mid.T @ mid / n)[::-1]
    found = white.shape[1]
    assert got[0].explained == pytest.approx(list(values[:found] / values.sum()), rel=1e-9)
    assert all(r.n == n and r.identity_error < 1e-9 for r in got)
    assert np.abs(white.T @ white / n - np.eye(found)).max() < 1e-9
    # Each column belongs to the eigenvalue at its place.
    assert np.abs(mid @ (mid.T @ white) / n - white * values[:found]).max() < 1e-8 * values[0]
    return found


def test_equals_plain_eigenvectors(spark):
    r = np.random.default_rng(3)
    assert check(spark, (r.standard_normal((90, 12)) * np.linspace(9, 1, 12) * 100).astype(int) + 100_000, 8) == 8


def test_equal_variances_and_flat_directions(spark):
    ties = np.repeat(np.eye(6, 9), 4, 0) * 100
    assert check(spark, ties.astype(int), 8) == 5
    assert check(spark, np.array([[1, 2], [3, 6], [1, 2]]), 8) == 1


def test_many_dimensions_stop_early_and_stay_exact():
    r = np.random.default_rng(5)
    x = r.standard_normal((400, 200)) * 0.9 ** np.arange(200)
    passes = []
    sizes, axes = bidiagonalise(lambda w: (passes.append(1), x.T @ (x @ w))[1], 200, 4, 30, 1)
    values, vectors = np.linalg.eigh(x.T @ x)
    assert len(passes) < 100
    assert sizes[:4] ** 2 == pytest.approx(values[::-1][:4])
    assert np.abs((axes[:, :4] * vectors[:, ::-1][:, :4]).sum(0)) == pytest.approx(np.ones(4))


def test_squares_beyond_64_bits_are_exact():
    x, n, sums = np.array([[2**32, -5], [1, 7]]), 2**30, [123, -456]
    assert [int(v) for v in squares(x, n, sums).to_pylist()] == [sum((n * int(c) - s) ** 2 for c, s in zip(r, sums)) for r in x]
    assert squares(x * 2**10, n, sums).to_pylist()[0] is None


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [0.5, -0.001]), (2, None), (3, [nan, 1.0]), (4, [inf, 1.0]), (5, [None, 1.0]), (6, []), (None, [1.0, 0.0]), (1, [0.5, -0.001]), (8, [1e300, 0.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    fixed = df.withColumn("embedding", fixed_point("embedding"))
    assert [r.embedding for r in fixed.collect()][:3] == [[100_512, 99_998], None, None]
    out = whiten(fixed).collect()
    assert sorted((r.vec_id or 0, len(r.whitened)) for r in out) == [(0, 1), (1, 1), (1, 1)]
    same = whiten(fixed.where("vec_id = 1")).collect()
    assert [(r.n, r.whitened, r.identity_error) for r in same] == [(2, [], 0.0)] * 2
    assert whiten(fixed.limit(0)).count() == 0
    assert whiten(fixed.where("vec_id = 6")).select(F.col("n")).count() <= 1
