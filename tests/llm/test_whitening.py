"""Whitened components equal those of a plain eigendecomposition, for odd rows too."""

import numpy as np
import pytest

from featurecraft.llm import queries, whitening


def whitened(spark, vectors, components=3):
    rows = whitening.indexed(spark.createDataFrame(vectors, "vec_id long, x array<float>, n string").repartition(3), "x")
    model = whitening.fit(rows, "x")
    white, error = whitening.whiten(rows, model, components)
    return {r["vec_id"]: r["whitened"] for r in white.collect()}, model, error


def test_components_of_correlated_vectors(spark, monkeypatch):
    monkeypatch.setattr(whitening, "ROWS_PER_BLOCK", 16)  # many blocks and several tasks
    monkeypatch.setattr(whitening, "BLOCKS_PER_TASK", 2)
    x = np.random.default_rng(1).normal(size=(150, 5)) @ np.random.default_rng(2).normal(size=(5, 5)) + 50
    x = x.astype(np.float32).astype(float)
    got, model, error = whitened(spark, [(i, v.tolist(), "own") for i, v in enumerate(x)])
    values, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    want = (x - x.mean(0)) @ directions[:, :-4:-1] / np.sqrt(values[:-4:-1])
    have = np.array([got[i] for i in range(len(x))])
    assert np.allclose(have * np.sign(have[0] * want[0]), want, atol=1e-8)
    assert np.allclose(model.eigenvalues, values[::-1]) and error < 1e-9


def test_odd_vectors(spark):
    odd = [(1, [1.0, 2.0, 7.0], None), (2, [2.0, 1.0, 7.0], None), (2, [2.0, 1.0, 7.0], None), (None, [0.0, 0.0, 7.0], None),
           (4, None, None), (5, [1.0, None, 7.0], None), (6, [1.0, float("nan"), 7.0], None), (7, [1.0, float("inf"), 7.0], None), (8, [1.0], None)]
    got, model, error = whitened(spark, odd)
    assert set(got) == {1, 2, None} and model.count == 4 and error < 1e-9
    assert all(len(v) == 2 for v in got.values())  # the third dimension never varies


@pytest.mark.parametrize("vectors", [[], [(1, [3.0, 4.0], None)], [(1, [3.0, 4.0], None)] * 3, [(1, [], None)]])
def test_nothing_to_whiten(spark, vectors):
    got, _, error = whitened(spark, vectors)
    assert all(v == [] for v in got.values()) and error == 0


def test_job_tells_deviations_exactly(spark, tmp_path):
    x = np.random.default_rng(3).normal(size=(40, 4)).astype(np.float32)
    spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<float>").write.parquet(
        str(tmp_path / "embeddings.parquet"))
    steps = np.floor(1024 * x.astype(float)).astype(int) + 100_000
    want = dict(enumerate(((40 * steps - steps.sum(0)) ** 2).sum(1).tolist()))
    rows = queries.whitened_embeddings(spark, str(tmp_path)).collect()
    assert {r["vec_id"]: r["deviation"] for r in rows} == want and len(rows) == 160
    assert sum(r["explained"] for r in rows if r["vec_id"] == 0) == pytest.approx(1)
