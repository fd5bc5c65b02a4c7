"""Whitening against a dense eigendecomposition."""

import math

import numpy as np
import pytest

from stockyard.llm import queries

SCHEMA = "vec_id long, embedding array<float>, component string"


def table(spark, tmp_path, rows):
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "embeddings.parquet"))
    return queries.whitened_embeddings(spark, str(tmp_path)).toPandas()


@pytest.mark.parametrize("dims", [70, 20, 3])
def test_matches_a_dense_decomposition(spark, tmp_path, dims):
    rng = np.random.default_rng(dims)
    vectors = (rng.standard_normal((400, dims)) * np.linspace(3, 1, dims)).astype(np.float32)
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    rows += [(900 + i, vectors[0].tolist(), None) for i in range(300)]  # copies weigh once
    bad = [None, [], [1.0], [math.nan] * dims, [math.inf] + [0.0] * (dims - 1), [None] + [0.0] * (dims - 1)]
    rows += [(2000 + i, v, "y") for i, v in enumerate(bad)]
    got = table(spark, tmp_path, rows)
    k = min(16, dims)
    assert len(got) == 700 * k and got.vec_id.max() < 2000
    x = np.floor(64 * vectors.astype(float)).astype(np.int64) + 1_000_000
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(0)
    centred = fit - sums / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    values, axes = values[::-1][:k], axes[:, ::-1][:, :k]
    want = (x - sums / n) @ (axes / np.sqrt(values))
    first = got[got.vec_id < 400].pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    sign = np.sign((first * want).sum(0))
    assert np.abs(first * sign - want).max() < 1e-8
    assert set(got.n) == {n}
    deviation = got[got.component == 1].set_index("vec_id").deviation
    assert all(deviation[i] == ((n * x[i] - sums) ** 2).sum() for i in range(400))
    assert np.allclose(got.groupby("component").explained.first(), values / np.trace(centred.T @ centred / n), rtol=1e-9)
    assert got.identity_error.max() < 1e-10


def test_vectors_without_variance_have_no_components(spark, tmp_path):
    assert table(spark, tmp_path, [(1, [0.5, 0.25], None), (2, [0.5, 0.25], None)]).empty


def test_directions_without_variance_are_left_out(spark, tmp_path):
    got = table(spark, tmp_path, [(i, [float(i), 2.0 * i, 1.0], None) for i in range(10)])
    assert set(got.component) == {1} and len(got) == 10


def test_no_vectors(spark, tmp_path):
    assert table(spark, tmp_path, [(1, None, None)]).empty
