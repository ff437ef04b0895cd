"""Whitened vectors against numpy on all vectors at once."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetcube.llm.whitening import refined_eigenvectors, whiten, whitened_embeddings

SCHEMA = "vec_id long, embedding array<float>, n string"


@pytest.mark.parametrize("values", [[9.0, 4.0, 1.0, 0.5], [5.0, 5.0, 5.0, 1.0], [3.0, 3.0 - 1e-9, 3.0 - 2e-9, 1.0, 1.0, 0.0],
                                    [2.0] * 6, [1e12, 1e12 - 1, 5.0, 4.0], list(np.geomspace(1, 1e-6, 64))])
def test_eigenvectors_reach_double_precision(values):
    turn = np.linalg.qr(np.random.default_rng(1).normal(size=(len(values), len(values))))[0]
    matrix = (turn * values) @ turn.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = refined_eigenvectors(matrix)
    assert np.abs(found - np.sort(values)[::-1]).max() < 1e-14 * len(values) * max(values)
    assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 1e-14 * len(values)
    assert np.abs(matrix @ vectors - vectors * found).max() < 1e-14 * len(values) * max(values)


def test_whitened_match_numpy(spark, scratch_dir):
    random = np.random.default_rng(2)
    data = (random.normal(size=(700, 20)) @ random.normal(size=(20, 20)) * 0.3).astype(np.float32)
    rows = [(i, v.tolist(), "x") for i, v in enumerate(data)] + [(1000 + i, data[0].tolist(), None) for i in range(300)]
    odd = [(5000, None, "x"), (5001, [None] + data[0].tolist()[1:], "x"), (5002, [float("nan")] * 20, "x"),
           (5003, [float("inf")] * 20, "x"), (5004, [1.0], "x"), (5005, [], "x")]
    spark.createDataFrame(rows + odd, SCHEMA).write.parquet(f"{scratch_dir}/embeddings.parquet")
    got = whitened_embeddings(spark, scratch_dir).toPandas()
    assert len(got) == 16 * len(rows) and got["n"].eq(len(np.unique(np.floor(data.astype(float) * 64), axis=0))).all()

    x = np.floor(data.astype(float) * 64).astype(int) + 1_000_000
    fit = np.unique(x, axis=0)
    values, vectors = np.linalg.eigh(np.cov(fit.T.astype(float), bias=True))
    first = got[got["vec_id"] < 700].sort_values(["component", "vec_id"])
    for k in range(1, 17):
        want = (x - fit.mean(axis=0)) @ vectors[:, -k] / np.sqrt(values[-k])
        have = first[first["component"] == k]["whitened"].to_numpy()
        assert min(np.abs(have - want).max(), np.abs(have + want).max()) < 1e-8
        assert np.allclose(first[first["component"] == k]["explained"], values[-k] / values.sum(), rtol=1e-9)
    n, total = len(fit), fit.sum(axis=0)
    want = [sum((n * int(a) - int(s)) ** 2 for a, s in zip(row, total)) for row in x]
    assert first[first["component"] == 1]["deviation"].tolist() == want
    assert got["identity_error"].max() < 1e-10 and got["identity_error"].nunique() == 1


def test_no_rows_and_no_variance(spark):
    assert whiten(spark.createDataFrame([], SCHEMA)).count() == 0
    assert whiten(spark.createDataFrame([(1, None, "x"), (2, [], "x")], SCHEMA)).count() == 0
    same = whiten(spark.createDataFrame([(1, [0.5, 1.0], "x"), (2, [0.5, 1.0], "x")], SCHEMA))
    assert [(r["n"], r["deviation"], r["whitened"]) for r in same.collect()] == [(1, 0, [])] * 2
    line = whiten(spark.createDataFrame([(i, [float(i), 2.0 * i], "x") for i in range(5)], SCHEMA))
    assert line.where(F.size("whitened") != 1).count() == 0
