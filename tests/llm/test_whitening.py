"""Embedding whitening against exact integer sums and decimal eigenvectors."""

import math

import numpy as np
import pytest

from tessera.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, whitened string"


def vectors(n: int, width: int, seed: int) -> np.ndarray:
    draw = np.random.default_rng(seed)
    return (draw.normal(size=(n, width)) @ np.diag(np.geomspace(3, 0.1, width)) @ draw.normal(size=(width, width)) + 5).astype(np.float32)


def test_whitened_rows(spark):
    v = vectors(300, 12, 1)
    v[50:150] = v[0]  # many copies of one vector
    odd = [None, [], [1.0] * 3, [*[1.0] * 11, None], [*[1.0] * 11, math.nan], [-math.inf, *[1.0] * 11], [1e30, *[1.0] * 11]]
    rows = [(i, x, "x") for i, x in enumerate([*v.tolist(), *odd])] + [(7, v[7].tolist(), "x")]
    df = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = whitening.whiten_vectors(whitening.fixed_point(df, "vec_id", "embedding"), "vec_id", 8).collect()
    got.sort(key=lambda r: r.vec_id)
    x = np.floor(np.vstack([v, v[7]]).astype(float) * 64).astype(object) + 1_000_000
    x = np.array([[int(c) for c in row] for row in x], object)
    n, total = len(x), x.sum(axis=0)
    assert len(got) == n * 8 and {r.n for r in got} == {n}
    deviation = ((n * x - total) ** 2).sum(axis=1)
    assert all(r.deviation == deviation[r.vec_id] for r in got)
    z = np.array([r.whitened for r in got]).reshape(n, 8)
    assert np.abs(np.cov(z.T, bias=True) - np.eye(8)).max() < 1e-9 and got[0].identity_error < 1e-9
    off = n * x - total
    covariance = (off.T @ off).astype(float) / n ** 3
    values, plain = np.linalg.eigh(covariance)
    assert [r.explained for r in got[:8]] == pytest.approx(values[::-1][:8] / np.trace(covariance), rel=1e-9)
    want = np.vstack([off[i] for i in [r.vec_id for r in got[::8]]]).astype(float) / n @ plain[:, ::-1][:, :8] / np.sqrt(values[::-1][:8])
    assert np.abs(np.abs(want) - np.abs(z)).max() < 1e-7


@pytest.mark.parametrize("gap", [1e-3, 1e-9, 1e-13, 0])
def test_close_eigenvalues(gap):
    """Three eigenvalues ``gap`` apart: known vectors are found again to double precision, or, where
    the values are equal, the space that they span."""
    draw = np.random.default_rng(3)
    q = np.linalg.qr(draw.normal(size=(20, 20)))[0].astype(np.longdouble)
    for _ in range(4):  # orthogonal in extended precision
        q = q @ (3 * np.eye(20) - q.T @ q) / 2
    values = np.array([5, 2 + 2 * gap, 2 + gap, 2, *np.linspace(1, 0.1, 16)], np.longdouble)
    values[1:3] = 2 + np.longdouble(gap) * np.array([2, 1])
    got, x = whitening.eigenvectors(q * values @ q.T)
    assert np.abs(got - values.astype(float)).max() < 1e-14
    assert np.abs(x.T @ x - np.eye(20)).max() < 1e-14
    match = np.abs(q.T.astype(float) @ x)
    alone = [0, *range(4, 20)] if gap < 1e-12 else range(20)
    assert np.abs(match[alone, alone] - 1).max() < 1e-14
    off = match - np.diag(np.diag(match))
    off[1:4, 1:4] = off[1:4, 1:4] * bool(gap)
    assert off.max() < max(1e-14, 1e-17 / gap if gap else 0)


def test_few_vectors(spark):
    def run(rows):
        df = spark.createDataFrame([(i, r, None) for i, r in enumerate(rows)], SCHEMA)
        return whitening.whiten_vectors(whitening.fixed_point(df, "vec_id", "embedding"), "vec_id").sort("vec_id").collect()

    assert run([]) == [] and run([None]) == []
    assert run([[1.0, 2.0]] * 3) == []  # nothing varies
    assert [r.whitened for r in run([[1.0, 2.0], [1.0, 4.0]])] == pytest.approx([-1, 1])
