"""Whitening against a direct eigendecomposition."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from parcelscope.llm import queries, whitening


@pytest.mark.parametrize("rank", [1, 3, 12])
def test_rank_one_updates_follow_the_whole_decomposition(rank):
    rng = np.random.default_rng(rank)
    rows = rng.normal(size=(80, rank)) @ rng.normal(size=(rank, 12)) * 50 + 1e5
    rows[20:25] = rows[19]
    spectrum, half = whitening.Spectrum.empty(12), whitening.Spectrum.empty(12)
    for row in rows[:50]:
        spectrum.add(row)
    for row in rows[50:]:
        half.add(row)
    spectrum.merge(half)
    centred = rows - rows.mean(0)
    scatter = centred.T @ centred
    assert np.allclose(spectrum.mean, rows.mean(0), rtol=1e-13)
    assert np.allclose(spectrum.vectors.T @ spectrum.vectors, np.eye(12), atol=1e-10)
    assert np.allclose((spectrum.vectors * spectrum.values) @ spectrum.vectors.T, scatter, atol=1e-8 * np.trace(scatter))


def test_whitened_vectors(spark):
    rng = np.random.default_rng(0)
    rows = rng.normal(size=(1500, 10)) @ rng.normal(size=(10, 10)) * 100 + 1e5
    table = spark.createDataFrame([(i % 1000, r.tolist(), 1) for i, r in enumerate(rows)], "vec_id bigint, embedding array<double>, part int")
    table = table.repartition(13)
    model = whitening.fit(table)
    covariance = np.cov(rows.T, bias=True)
    values = np.linalg.eigvalsh(covariance)[::-1]
    assert np.allclose(model.variances, values, rtol=1e-10)
    assert np.allclose(covariance @ model.components, model.components * values, atol=1e-8 * values[0])
    assert whitening.identity_error(table, model, 4) < 1e-9
    found = whitening.whiten(table, model, 4).toPandas()
    assert len(found) == 6000 and found.explained.max() == pytest.approx(values[0] / values.sum())
    assert np.allclose(found.groupby("component").whitened.agg(lambda x: (x**2).mean()), 1)


def test_vectors_without_variance_and_none_at_all(spark):
    layout = "vec_id bigint, embedding array<float>"
    odd = spark.createDataFrame([(1, [1.0, 2.0]), (1, [1.0, 2.0]), (None, [1.0]), (3, [1.0, 4.0]), (4, None), (5, [None]), (6, [float("nan")])], layout)
    table = odd.where(whitening.is_finite(F.col("embedding")))
    assert table.count() == 4
    found = whitening.whiten(table, whitening.fit(table), 8).collect()
    assert len(found) == 8
    assert all((r.whitened is None) == (r.component == 2) for r in found)
    same = table.where("vec_id = 1")
    assert {r.whitened for r in whitening.whiten(same, whitening.fit(same)).collect()} == {None}
    none = table.limit(0)
    assert whitening.fit(none) is None and whitening.whiten(none, None).count() == 0


def test_whole_number_deviations_are_exact(spark, tmp_path):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(400, 9)).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [float("inf")] * 9)]
    spark.createDataFrame(rows, "vec_id bigint, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    found = queries.whitened_embeddings(spark, str(tmp_path)).toPandas()
    whole = np.floor(1024 * vectors.astype(np.float64)).astype(int).astype(object) + 100_000
    expected = ((400 * whole - whole.sum(0)) ** 2).sum(1)
    assert len(found) == 3200 and (found.n == 400).all() and found.identity_error.max() < 1e-9
    assert all(expected[r.vec_id] == r.deviation for r in found.itertuples())
