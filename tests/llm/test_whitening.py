"""Whitened embeddings against direct computation on small made-up vectors."""

import numpy as np
import pytest

from contrail.llm.whitening import refined_eigenvectors, whitened_components


@pytest.mark.parametrize("values", [
    np.linspace(1, 50, 40), np.r_[np.full(10, 7.0), np.full(10, 7 + 1e-9), np.linspace(1, 2, 10), np.zeros(5)],
    np.r_[1e6, 1 + 1e-7 * np.arange(20), 1e-6], np.full(6, 3.0), np.zeros(4)])
def test_eigenvectors_of_separate_and_clustered_eigenvalues(values):
    turn = np.linalg.qr(np.random.default_rng(3).normal(size=(len(values),) * 2))[0]
    matrix = turn @ np.diag(values) @ turn.T
    matrix = (matrix + matrix.T) / 2
    found, axes = refined_eigenvectors(matrix)
    size = max(values.max(), 1e-300)
    assert np.allclose(found, np.sort(values)[::-1], rtol=0, atol=1e-14 * size)
    assert np.abs(axes.T @ axes - np.eye(len(values))).max() < 2e-15
    assert np.abs(matrix @ axes - axes * found).max() < 2e-15 * size


def test_components_equal_direct_computation(spark):
    random = np.random.default_rng(8)
    data = random.normal(size=(400, 6)) @ random.normal(size=(6, 6)) + [0, 5, -3, 0, 100, 0]
    rows = [(i, [float(np.float32(c)) for c in v], "kept") for i, v in enumerate(data)]
    rows += [rows[7], (900, None, ""), (901, [None] * 6, ""), (902, [float("nan")] * 6, ""), (903, [1.0] * 5 + [float("inf")], "")]
    found = whitened_components(spark.createDataFrame(rows, "vec_id long, embedding array<float>, n string"), components=4).collect()
    x = np.floor(64 * np.array([r[1] for r in rows[:401]])).astype(int) + 1_000_000
    z = x - x.mean(axis=0)
    values, axes = np.linalg.eigh(z.T @ z / 401)
    assert len(found) == 401 * 4
    for r in found:
        k = -r["component"]
        mine = z[r["vec_id"]] @ axes[:, k] / values[k] ** 0.5
        assert abs(abs(r["whitened"]) - abs(mine)) < 1e-9
        assert r["deviation"] == sum((401 * int(a) - int(s)) ** 2 for a, s in zip(x[r["vec_id"]], x.sum(axis=0)))
        assert r["n"] == 401 and r["identity_error"] < 1e-9 and abs(r["explained"] - values[k] / values.sum()) < 1e-12


def test_rows_without_spread_and_empty_tables(spark):
    schema = "vec_id long, embedding array<float>"
    assert whitened_components(spark.createDataFrame([], schema)).count() == 0
    assert whitened_components(spark.createDataFrame([(1, None)], schema)).count() == 0
    assert whitened_components(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], schema)).count() == 0
    line = whitened_components(spark.createDataFrame([(1, [1.0, 2.0]), (2, [3.0, 6.0])], schema)).collect()
    assert [(r["component"], round(abs(r["whitened"]), 9)) for r in line] == [(1, 1.0), (1, 1.0)]
