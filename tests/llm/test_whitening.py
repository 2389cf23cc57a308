"""Whitened vectors against NumPy's eigenvectors."""

import numpy as np

from salescope.llm.whitening import pivoted_cholesky, principal_components, whiten


def test_components_equal_numpys():
    rng = np.random.default_rng(3)
    a = rng.normal(size=(7, 5)) @ rng.normal(size=(5, 7))
    a = a @ a.T
    factor = pivoted_cholesky(a)
    assert factor.shape == (7, 5) and np.allclose(factor @ factor.T, a)
    variances, axes = principal_components(a)
    assert np.allclose(variances, np.linalg.eigvalsh(a)[::-1][:5])
    assert np.allclose(a @ axes, axes * variances) and np.allclose(axes.T @ axes, np.eye(5))


def test_vectors_whitened(spark):
    rng = np.random.default_rng(4)
    vectors = (rng.normal(size=(200, 6)) * [3, 2, 1, 1, 0.5, 0]).round(3)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(200, vectors[0].tolist())]
    left_out = [(201, None), (202, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (203, [float("nan")] * 6), (204, [float("inf")] * 6), (205, []), (206, [1.0]), (207, [1e300] * 6)]
    found = whiten(spark.createDataFrame(rows + left_out, "values long, vector array<double>"), "vector").orderBy("row.values").collect()
    assert [r.row["values"] for r in found] == list(range(201))

    x = np.floor(64 * np.vstack([vectors, vectors[:1]])).astype(int) + 1_000_000
    points = np.unique(x, axis=0)
    n, sums = len(points), points.sum(0)
    variances, axes = np.linalg.eigh(np.cov(points.T, bias=True))
    expected = ((x - sums / n) @ axes / np.sqrt(np.maximum(variances, 1e-9)))[:, ::-1][:, :5]
    got = np.array([[v.whitened for v in r["values"]] for r in found])
    assert got.shape == (201, 5) and np.allclose(np.abs(got), np.abs(expected), atol=1e-8)
    assert [r.deviation for r in found] == ((n * x - sums) ** 2).sum(1).tolist()
    assert {r.n for r in found} == {n} and found[0].identity_error < 1e-9
    assert np.allclose([v.explained for v in found[0]["values"]], variances[::-1][:5] / variances.sum())


def test_nothing_to_whiten(spark):
    empty = spark.createDataFrame([], "id long, vector array<float>")
    assert whiten(empty, "vector").count() == 0
    assert whiten(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], empty.schema), "vector").count() == 0
