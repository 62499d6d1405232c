"""Whitened embeddings against exact fractions and numpy on made-up vectors."""

from fractions import Fraction
from math import floor, inf, nan

import numpy as np
import pytest

from tidemark.llm import whitening
from tidemark.llm.tridiagonal import leading_eigenvectors

SCHEMA = "vec_id long, embedding array<float>, x string, whitened int"


def spread(rng, n):
    q = np.linalg.qr(rng.normal(size=(n, n)))[0]
    return [np.cov(rng.normal(size=(n, 5 * n))), q @ np.diag([3.0] * (n // 2) + [1.0] * (n - n // 2)) @ q.T, np.eye(n),
            np.zeros((n, n)), np.kron(np.eye(n // 2), [[2, 1], [1, 2]]), np.diag(np.arange(n) * 1e9), q[:, :2] @ q[:, :2].T]


@pytest.mark.parametrize("n", [2, 6, 40])
def test_eigenvectors_like_numpy(n):
    for matrix in spread(np.random.default_rng(n), n):
        values, vectors = leading_eigenvectors(matrix, 16)
        k, size = min(16, n), max(1.0, np.abs(matrix).max())
        assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][:k], atol=1e-13 * size * n)
        assert np.allclose(vectors.T @ vectors, np.eye(k), atol=1e-12)
        assert np.allclose(matrix @ vectors, vectors * values, atol=1e-12 * size)


def test_like_exact_arithmetic(spark):
    rng = np.random.default_rng(2)
    rows = [(i, (rng.normal(size=5) * [3, 1, 1, 0.1, 0]).tolist()) for i in range(80)]
    rows += [(100 + i, rows[0][1]) for i in range(300)] + [(None, rows[1][1]), (7, rows[2][1])]
    odd = [(500, None), (501, [1.0, None, 0.0, 0.0, 0.0]), (502, [nan] * 5), (503, [inf] * 5), (504, [1.0]), (505, [3e9] * 5), (506, [])]
    vectors = spark.createDataFrame([(*r, "x", 1) for r in rows + odd], SCHEMA).repartition(7)
    model = whitening.learn_whitening(vectors)
    got = whitening.whiten(vectors, model).collect()
    assert sorted(str(r.vec_id) for r in got) == sorted(str(i) for i, _ in rows)

    on_grid = [tuple(floor(Fraction(float(np.float32(c))) * 64) + 1_000_000 for c in v) for _, v in rows]
    fit = sorted(set(on_grid))
    n, sums = len(fit), [sum(c) for c in zip(*fit)]
    assert (model.n, model.sums) == (n, sums)
    deviations = sorted((str(i), sum((n * a - s) ** 2 for a, s in zip(x, sums))) for (i, _), x in zip(rows, on_grid))
    assert sorted((str(r.vec_id), r.deviation) for r in got) == deviations

    centred = np.array([[float(Fraction(a) - Fraction(s, n)) for a, s in zip(x, sums)] for x in fit])
    values = np.linalg.eigvalsh(centred.T @ centred / n)[::-1]
    assert len(model.explained) == 4 and np.allclose(model.explained, values[:4] / values.sum(), rtol=1e-9)
    white = centred @ model.projection
    assert np.allclose(white.T @ white / n, np.eye(4), atol=1e-9) and model.identity_error < 1e-9
    place = {x: w for x, w in zip(fit, white)}
    by_id = {r.vec_id: r.whitened for r in got if r.vec_id != 7}
    assert all(np.allclose(by_id[i], place[x]) for (i, _), x in zip(rows, on_grid) if i != 7)


def test_large_distances_stay_exact():
    n, x = 10 ** 6, np.array([[2 ** 30, 0], [3, 4]])
    sums = [n * (whitening.OFFSET + 1), n * whitening.OFFSET]
    assert whitening._deviations(x, n, sums) == [None, (n * 2) ** 2 + (n * 4) ** 2]


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [])], [(1, [0.5, 2.0]), (2, [0.5, 2.0])]])
def test_without_variation(spark, rows):
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    model = whitening.learn_whitening(vectors)
    got = whitening.whiten(vectors, model).collect()
    assert not model.explained and [(r.whitened, r.deviation) for r in got] == [([], 0)] * (len(rows) if len(rows) == 2 else 0)
