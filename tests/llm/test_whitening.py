"""Whitening against numpy's eigenvectors, with exact sums."""

from __future__ import annotations

import numpy as np
import pytest

from logsift.llm.whitening import leading_eigenpairs, whiten


def _covariances():
    dice = np.random.default_rng(1)
    for size in (1, 2, 40):
        rows = dice.normal(size=(500, size)) * np.linspace(1, 5, size)
        yield rows.T @ rows
    rows = dice.normal(size=(6, 40))
    yield rows.T @ rows
    turn = np.linalg.qr(dice.normal(size=(40, 40)))[0]
    yield (turn * np.array([5.0] * 3 + [5 + 1e-9, 5 + 1e-6] + [2.0] * 20 + [0.0] * 15)) @ turn.T
    yield np.eye(5) * 3


@pytest.mark.parametrize("matrix", list(_covariances()))
def test_eigenpairs_equal_numpy(matrix):
    values, vectors = leading_eigenpairs(matrix, 12)
    want = np.linalg.eigvalsh(matrix)[::-1][:12]
    want = want[want > 1e-9 * want[0]]
    assert np.allclose(values, want, rtol=1e-12)
    assert np.abs(matrix @ vectors - vectors * values).max() < 1e-12 * want[0]
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-5)


def test_no_variance_gives_no_components():
    assert leading_eigenpairs(np.zeros((4, 4)), 3)[0].size == 0


def test_whitened_vectors(spark):
    points = np.random.default_rng(2).normal(size=(300, 6)) @ np.diag([5, 4, 3, 2, 1, 0.5])
    rows = [(i if i else None, p.tolist(), 1) for i, p in enumerate(points)] + [(5, points[5].tolist(), 1)]
    odd = [(900, None, 1), (901, [1.0, None] * 3, 1), (902, [float("nan")] * 6, 1), (903, [float("inf")] * 6, 1), (904, [], 1), (905, [1.0], 1)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, n int").repartition(3)
    found = whiten(table, most=4).collect()
    x = np.floor(64 * np.array([p for _, p, _ in rows])).astype(np.int64) + 1_000_000
    n, centred = len(x), len(x) * x - x.sum(axis=0)
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    whitened = centred / n @ vectors[:, ::-1] / np.sqrt(values[::-1])
    assert len(found) == 4 * n
    by_key = {(r.vec_id, r.component): r for r in found}
    for row, (key, *_) in enumerate(rows):
        for k in range(4):
            r = by_key[key, k + 1]
            assert r.n == n and int(r.deviation) == (centred[row] ** 2).sum()
            assert abs(abs(r.whitened) - abs(whitened[row, k])) < 1e-9
            assert abs(r.explained - values[::-1][k] / values.sum()) < 1e-12 and r.identity_error < 1e-9


def test_deviation_beyond_64_bits(spark):
    table = spark.createDataFrame([(1, [3e8]), (2, [-3e8]), (3, [0.0])], "vec_id long, embedding array<double>")
    found = {r.vec_id: int(r.deviation) for r in whiten(table).collect()}
    assert found == {1: (3 * 64 * 3 * 10**8) ** 2, 2: (3 * 64 * 3 * 10**8) ** 2, 3: 0}


def test_few_or_equal_vectors(spark):
    table = spark.createDataFrame([(1, [0.5, 0.25])] * 2, "vec_id long, embedding array<float>")
    assert whiten(table).count() == 0
    assert whiten(table.where("false")).count() == 0
