"""Whitening against numpy's eigenvectors and exact whole-number sums."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from emberwatch.llm.queries import whitened_embeddings
from emberwatch.llm.whitening import factor, orthogonal_columns


@pytest.mark.parametrize("columns", [1, 2, 5, 8])
def test_rotated_factor_has_the_eigenvalues(columns):
    data = np.random.default_rng(columns).normal(size=(50, columns)) * 10.0 ** np.arange(columns)
    scatter = data.T @ data
    lower = factor(scatter)
    assert lower @ lower.T == pytest.approx(scatter, rel=1e-9)
    rotated = orthogonal_columns(lower)
    assert np.sort((rotated**2).sum(0)) == pytest.approx(np.sort(np.linalg.svd(data, compute_uv=False) ** 2), rel=1e-6)


def test_factor_leaves_out_what_has_no_variance():
    assert factor(np.zeros((3, 3))).shape == (3, 0)
    assert factor(np.ones((3, 3))).shape == (3, 1)


def written(spark, path, rows):
    spark.createDataFrame([(i, row, "clash") for i, row in enumerate(rows)], "vec_id bigint, embedding array<float>, whitened string").repartition(3).write.parquet(str(path / "embeddings.parquet"))
    return str(path)


def test_embeddings(spark, tmp_path):
    rows = np.random.default_rng(5).normal(size=(400, 10)).astype(np.float32) * np.arange(1, 11, dtype=np.float32)
    rows[:150] = rows[0]
    odd = [None, [None] * 10, [float("nan")] + [0.0] * 9, [float("inf")] + [0.0] * 9, [1.0, 2.0], []]
    found = whitened_embeddings(spark, written(spark, tmp_path, rows.tolist() + odd)).toPandas()
    assert found.groupby("vec_id").size().eq(8).all() and found.vec_id.nunique() == 400
    x = np.floor(1024 * rows.astype(float)).astype(int) + 100_000
    exact = [sum(int(d) ** 2 for d in 400 * row - x.sum(0)) for row in x]
    assert (found.drop_duplicates("vec_id").sort_values("vec_id").deviation == exact).all()
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    expected = (x - x.mean(0)) @ vectors[:, ::-1][:, :8] / np.sqrt(values[::-1][:8])
    whitened = found.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    assert np.abs(whitened) == pytest.approx(np.abs(expected), abs=1e-7)
    assert (np.abs((whitened * expected).mean(0)) > 0.999).all()
    assert found[found.vec_id == 0].sort_values("component").explained.tolist() == pytest.approx(values[::-1][:8] / values.sum())
    assert (found.n == 400).all() and (found.identity_error < 1e-9).all()


@pytest.mark.parametrize("rows, components", [([], 0), ([None], 0), ([[1.0, 2.0]] * 3, 0), ([[1.0, 2.0], [3.0, 6.0], [5.0, 10.0]], 1), ([[1e30, 0.0], [0.0, 0.0]], 1)])
def test_few_or_equal_rows(spark, tmp_path, rows, components):
    found = whitened_embeddings(spark, written(spark, tmp_path, rows))
    assert found.agg(F.coalesce(F.max("component"), F.lit(0))).first()[0] == components
