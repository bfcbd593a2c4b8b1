"""Whitening against the full covariance matrix."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyroll.llm.eigen import leading_eigenpairs
from tallyroll.llm.whitening import fixed_point, whitened


@pytest.mark.parametrize("size", [1, 5, 60, 400])
def test_eigenpairs_reach_double_precision(size):
    draw = np.random.default_rng(size)
    turn = np.linalg.qr(draw.standard_normal((size, size)))[0]
    spectrum = np.sort(np.concatenate([[50, 50, 20, 19.99][:size], draw.random(max(0, size - 4))]))[::-1]
    values, vectors = leading_eigenpairs(lambda x: turn @ (spectrum[:, None] * (turn.T @ x)), size, 8)
    assert np.allclose(values, spectrum[:8], rtol=1e-12)
    product = turn @ (spectrum[:, None] * (turn.T @ vectors))
    assert np.abs(product - vectors * values).max() < 1e-12 * spectrum[0]


def test_whitened_rows_equal_the_dense_answer(spark):
    draw = np.random.default_rng(3)
    rows = (draw.standard_normal((300, 12)) * np.linspace(3, 0.2, 12)).tolist() + [[1.0] * 12] * 100
    odd = [None, [], [1.0, None] * 6, [float("nan")] * 12, [float("inf")] * 12, [1e300] * 12, [1.0] * 3]
    df = spark.createDataFrame([(i, row, "x") for i, row in enumerate(rows + odd)],
                               "vec_id long, v array<float>, component string")
    df = df.withColumn("v", fixed_point(F.col("v"), 1024, 100000))
    got = whitened(df, "vec_id", "v", 4).toPandas().sort_values(["component", "vec_id"])
    x = np.floor(np.array(rows, dtype=np.float32).astype(float) * 1024).astype(np.int64) + 100000
    n = len(x)
    covariance = np.cov(x.T, bias=True)
    values, vectors = np.linalg.eigh(covariance)
    assert (got["n"] == n).all() and got["identity_error"].max() < 1e-10
    exact = [int(d) for d in ((n * x - x.sum(axis=0)).astype(object) ** 2).sum(axis=1)]
    for component, part in got.groupby("component"):
        want = (x - x.mean(axis=0)) @ vectors[:, -component] / np.sqrt(values[-component])
        have = part["whitened"].to_numpy()
        assert part["vec_id"].tolist() == list(range(n))
        assert np.allclose(have, np.sign(have @ want) * want, atol=1e-9)
        assert np.allclose(part["explained"], values[-component] / np.trace(covariance))
        assert [int(d) for d in part["deviation"]] == exact


def test_tables_without_variance(spark):
    schema = "vec_id long, v array<long>"
    assert whitened(spark.createDataFrame([], schema), "vec_id", "v").count() == 0
    assert whitened(spark.createDataFrame([(1, [5, 5]), (None, [5, 5])], schema), "vec_id", "v").count() == 0
    line = [(1, [10 ** 12, 2]), (1, [-10 ** 12, 2]), (None, [0, 2])]
    found = whitened(spark.createDataFrame(line, schema), "vec_id", "v").collect()
    assert [r["component"] for r in found] == [1, 1, 1]
    assert sorted(int(r["deviation"]) for r in found) == [0, 9 * 10 ** 24, 9 * 10 ** 24]
