"""Whitened vectors against a plain eigendecomposition. All vectors are made up."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedmart.llm import queries, whitening


def vectors(n, size, seed=0):
    rng = np.random.default_rng(seed)
    return np.rint(rng.normal(size=(n, size)) * 50 * 0.7 ** np.arange(size) + 100_000).astype(int)


def stored(spark, rows):
    return spark.createDataFrame([(i, r, "x") for i, r in enumerate(np.asarray(rows).tolist())], "id long, v array<long>, whitened string")


def test_axes_equal_an_eigendecomposition(spark):
    rows = vectors(300, 6)
    rows[:40] = rows[0]
    found = whitening.fit(stored(spark, rows).repartition(5), "v")
    centred = rows - rows.mean(0)
    values, axes = np.linalg.eigh(centred.T @ centred / len(rows))
    assert (found.n, found.sums.tolist()) == (300, rows.sum(0).tolist())
    assert found.variances == pytest.approx(values[::-1], rel=1e-9)
    assert np.abs(found.axes @ axes[:, ::-1]) == pytest.approx(np.eye(6), abs=1e-7)
    got = np.array([r.whitened for r in whitening.whitened(stored(spark, rows), "v", found).orderBy("id").collect()])
    assert got == pytest.approx(centred @ found.axes.T / np.sqrt(found.variances), abs=1e-9)
    assert whitening.identity_error(stored(spark, rows), "v", found) < 1e-9


def test_dependent_dimensions_have_no_axis(spark):
    rows = vectors(50, 4)
    rows = np.column_stack([rows, rows[:, 0] + rows[:, 1], np.full(50, 7)])
    found = whitening.fit(stored(spark, rows), "v")
    assert len(found.variances) == 4
    assert found.variances.sum() == pytest.approx(rows.var(0).sum())
    assert whitening.identity_error(stored(spark, rows), "v", found) < 1e-8


@pytest.mark.parametrize("n", [0, 1, 3])
def test_equal_or_absent_vectors_have_no_axes(spark, n):
    table = stored(spark, [[5, 6]] * n)
    found = whitening.fit(table, "v")
    assert (found.n, len(found.axes)) == (n, 0)
    assert [r.whitened for r in whitening.whitened(table, "v", found).collect()] == [[]] * n


def test_embeddings_of_a_stored_table(spark, tmp_path):
    kept = np.random.default_rng(1).normal(size=(120, 10))
    odd = [None, [None] * 10, [float("nan")] + [0.0] * 9, [float("-inf")] + [0.0] * 9]
    rows = [(i, v) for i, v in enumerate([*odd, *kept.tolist()])]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    got = queries.whitened_embeddings(spark, str(tmp_path)).orderBy("vec_id", "component").collect()
    x = np.floor(1024 * kept.astype(np.float32).astype(float)).astype(int) + 100_000
    centred = x - x.mean(0)
    values, axes = np.linalg.eigh(centred.T @ centred / 120)
    assert [(r.vec_id, r.component) for r in got] == [(i + 4, c + 1) for i in range(120) for c in range(8)]
    assert [r.deviation for r in got[::8]] == ((120 * x - x.sum(0)) ** 2).sum(1).tolist()
    want = np.abs(centred @ axes[:, ::-1][:, :8] / np.sqrt(values[::-1][:8]))
    assert np.abs([r.whitened for r in got]) == pytest.approx(want.ravel(), abs=1e-8)
    assert [r.explained for r in got[:8]] == pytest.approx((values[::-1] / values.sum())[:8])
    assert {r.n for r in got} == {120} and all(r.identity_error < 1e-9 for r in got)


def test_no_embeddings(spark, tmp_path):
    spark.createDataFrame([], "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    assert queries.whitened_embeddings(spark, str(tmp_path)).count() == 0
