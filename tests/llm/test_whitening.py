"""Whitening against numpy's own eigenvectors, on vectors made up for the test."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pytest

from salesmart.llm import whitening


@pytest.mark.parametrize("values", [
    [9, 8, 7, 3, 2, 1, 0.5, 0.1], [5] * 6 + [1] * 6, [4, 4 - 1e-7, 4 - 2e-7, 1e-6, 0, 0], [2.0], np.geomspace(1e6, 1e-4, 64), np.ones(20), [3, 0, 0, 0],
])
def test_components_of_known_matrices(values):
    draw = np.random.default_rng(1)
    turn, _ = np.linalg.qr(draw.standard_normal((len(values), len(values))))
    matrix = turn * values @ turn.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = whitening.main_components(matrix, 16)
    want = [v for v in sorted(values, reverse=True)[:16] if v > len(values) * 1e-14 * max(values)]
    assert np.allclose(found, want, rtol=1e-7, atol=1e-13 * max(values))
    assert np.allclose(vectors.T @ vectors, np.eye(len(want)), atol=1e-9)
    assert np.abs(matrix @ vectors - vectors * found).max() <= 1e-12 * max(values)


def test_many_eigenvalues_close_around_an_interval():
    """Made-up spectra so dense that an interval has more neighbours close by than members."""
    draw = np.random.default_rng(84)
    for size in (64, 100):
        for _ in range(8):
            turn, _ = np.linalg.qr(draw.standard_normal((size, size)))
            matrix = turn * np.r_[3, 1.2, 0.65 + 0.01 * draw.random(size - 2)] @ turn.T
            matrix = (matrix + matrix.T) / 2
            found, vectors = whitening.main_components(matrix, 16)
            assert np.allclose(found, np.linalg.eigvalsh(matrix)[::-1][:16], rtol=1e-9)
            assert np.abs(matrix @ vectors - vectors * found).max() <= 1e-11


def test_counts_above_a_bound():
    draw = np.random.default_rng(2)
    for _ in range(50):
        half = draw.standard_normal((9, 9))
        matrix, bound = half + half.T, draw.standard_normal()
        assert whitening.count_above(matrix, bound) == (np.linalg.eigvalsh(matrix) > bound).sum()
    assert whitening.count_above(np.array([[0.0, 1.0], [1.0, 0.0]]), 0) == 1


def test_whitening(spark):
    draw = np.random.default_rng(3)
    data = (draw.standard_normal((300, 6)) * [3, 2.5, 2, 1, 0.5, 0.2]).astype(np.float32)
    rows = [(k, v.tolist(), 1) for k, v in enumerate(data)] + [(1000 + k, data[0].tolist(), 1) for k in range(90)]
    odd = [(1, None, 1), (2, [], 1), (3, [None] + [0.0] * 5, 1), (4, [math.nan] * 6, 1), (5, [math.inf] * 6, 1), (6, [1.0] * 5, 1), (7, [3e38] * 6, 1)]
    rows += [(None, data[1].tolist(), 1)]
    got = whitening.whiten(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, component int")).collect()
    assert len(got) == 6 * len(rows)

    x = np.floor(64 * np.array([r[1] for r in rows])).astype(np.int64) + 1_000_000
    fit = np.unique(x, axis=0)
    n, total = len(fit), fit.sum(axis=0)
    centred = (fit * n - total) / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    white = ((x * n - total) / n) @ vectors[:, ::-1] / np.sqrt(values[::-1])
    by_id = defaultdict(dict)
    for r in got:
        by_id[r.vec_id][r.component] = r
        assert r.n == n and r.identity_error <= 1e-9 and math.isclose(r.explained, values[-r.component] / values.sum(), rel_tol=1e-9)
    signs = {c: math.copysign(1, by_id[0][c].whitened * white[0][c - 1]) for c in range(1, 7)}
    for (vec_id, *_), own, scores in zip(rows, x, white, strict=True):
        for c, r in by_id[vec_id].items():
            assert r.deviation == sum((int(a) * n - int(s)) ** 2 for a, s in zip(own, total, strict=True))
            assert math.isclose(r.whitened * signs[c], scores[c - 1], rel_tol=1e-9, abs_tol=1e-9)


def test_tables_without_variance(spark):
    for rows in ([], [(1, None)], [(1, [0.5, 0.5]), (2, [0.5, 0.5])]):
        assert whitening.whiten(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect() == []
