"""Whitened vectors against a decomposition by NumPy."""

import numpy as np
import pytest

from pointstream.llm.whitening import orthogonal_columns, pivoted_cholesky, whiten

SCHEMA = "vec_id long, embedding array<float>, x string, whitened int"


def rows_of(matrix, start=0):
    return [(start + i, [float(v) for v in row], "x", i) for i, row in enumerate(matrix)]


def test_whitened_rows(spark):
    rng = np.random.default_rng(1)
    cloud = rng.normal(size=(400, 9)) @ rng.normal(size=(9, 9)) + 5
    rows = rows_of(cloud) + rows_of(np.repeat(cloud[:1], 300, axis=0), 1000)
    odd = [(5000, None, "x", 0), (5001, [1.0] * 8 + [None], "x", 0), (5002, [], "x", 0),
           (5003, [float("nan")] * 9, "x", 0), (5004, [float("inf")] * 9, "x", 0),
           (5005, [1.0] * 8, "x", 0), (None, rows[3][1], "x", 0)]
    found = whiten(spark.createDataFrame(rows + odd, SCHEMA)).toPandas()
    assert len(found) == 4 * (len(rows) + 1)

    x = np.floor(cloud.astype("float32").astype(float) * 256).astype(int)
    variances, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    want = ((x - x.mean(0)) @ vectors / np.sqrt(variances))[:, ::-1][:, :4]
    n = len(np.unique(x, axis=0))
    exact = ((n * x - x.sum(0)) ** 2).sum(1)
    for k in range(4):
        part = found[(found.component == k + 1) & (found.vec_id < 400)].sort_values("vec_id")
        sign = np.sign(part.whitened.iloc[0] * want[0, k])
        assert np.allclose(part.whitened * sign, want[:, k], atol=1e-9)
        assert np.allclose(part.explained, variances[::-1][k] / variances.sum(), rtol=1e-12)
        assert (part.deviation.to_numpy() == exact).all()
        copies = found[(found.component == k + 1) & (found.vec_id >= 1000) & (found.vec_id < 5000)]
        assert np.allclose(copies.whitened, part.whitened.iloc[0], atol=1e-12)
    assert set(found.n) == {n} and found.identity_error.max() < 1e-9


@pytest.mark.parametrize("matrix, components", [
    (np.zeros((0, 3)), 0), (np.ones((5, 3)), 0), (np.outer(np.arange(6), [1, 2, 3]), 1)])
def test_vectors_of_few_directions(spark, matrix, components):
    found = whiten(spark.createDataFrame(rows_of(matrix), SCHEMA)).toPandas()
    assert len(found) == components * len(matrix)
    assert set(found.component) == set(range(1, components + 1))


def test_factors_keep_small_variances():
    """The smallest variance is 1e-12 of the largest."""
    rng = np.random.default_rng(2)
    for size in (1, 2, 7, 32):
        base = np.linalg.qr(rng.normal(size=(size, size)))[0]
        scales = np.logspace(0, -6, size)
        a = (base * scales ** 2) @ base.T
        factor, order = pivoted_cholesky(a)
        assert np.allclose(factor @ factor.T, a[np.ix_(order, order)], atol=1e-15)
        columns = orthogonal_columns(factor)
        norms = np.sort(np.sqrt((columns ** 2).sum(0)))[::-1][:size]
        assert np.allclose(norms, scales, rtol=1e-3)
