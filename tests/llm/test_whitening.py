"""Whitened vectors against a dense eigenvalue solver and exact whole numbers.  All vectors are made up."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from voltaic.llm import whitening


@pytest.mark.parametrize("values", [
    np.arange(1.0, 41), np.array([1.0] * 10 + [2.0] * 5 + [7.0]), np.logspace(-9, 3, 30), np.array([3.0]),
    np.array([0.0, 0, 0, 5]), np.array([-2.0, -1, 0, 1, 2]),
])
def test_components_match_a_dense_solver(values):
    rng = np.random.default_rng(1)
    q, _ = np.linalg.qr(rng.standard_normal((len(values), len(values))))
    matrix = (q * values) @ q.T
    matrix = (matrix + matrix.T) / 2
    for count in (1, 16, len(values)):
        got, vectors = whitening.leading_components(matrix, min(count, len(values)))
        want = np.sort(values)[::-1][:count]
        scale = np.abs(values).max()
        assert np.abs(got - want).max() < 1e-12 * scale
        assert np.abs(vectors.T @ vectors - np.eye(len(got))).max() < 1e-12
        assert np.abs(matrix @ vectors - vectors * got).max() < 1e-12 * scale


def vectors_frame(spark, rows):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(rows)], "vec_id bigint, vector array<float>")
    return df.withColumn("x", F.lit("clash")).withColumn("n", F.lit(1))


def test_whitened_vectors_match_dense_algebra(spark):
    rng = np.random.default_rng(2)
    rows = (rng.standard_normal((300, 20)) * np.linspace(0.5, 3, 20)).astype(np.float32).tolist()
    rows += rows[:50] + [None, [], [1.0] * 19, [math.nan] * 20, [math.inf] * 20, [None] * 20]
    got = whitening.whiten(vectors_frame(spark, rows)).toPandas()
    x = [[math.floor(64 * float(c)) + 1_000_000 for c in row] for row in rows[:350]]
    distinct = np.array(sorted(set(map(tuple, x))))
    n, mean = len(distinct), distinct.mean(axis=0)
    values, axes = np.linalg.eigh(np.cov(distinct.T, bias=True))
    values, axes = values[::-1][:16], axes[:, ::-1][:, :16]
    assert len(got) == 350 * 16 and set(got.n) == {n} and got.identity_error.max() < 1e-9
    table = got.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    want = (np.array(x) - mean) @ axes / np.sqrt(values)
    assert np.abs(np.abs(table) - np.abs(want)).max() < 1e-7
    share = got.groupby("component").explained.first().to_numpy()
    assert np.allclose(share, values / np.trace(np.cov(distinct.T, bias=True)), rtol=1e-9)
    sums = [sum(int(v) for v in column) for column in distinct.T]
    exact = [sum((n * c - s) ** 2 for c, s in zip(row, sums, strict=True)) for row in x]
    assert got[got.component == 1].sort_values("vec_id").deviation.tolist() == exact


def test_odd_tables(spark):
    assert whitening.whiten(vectors_frame(spark, [])).collect() == []
    assert whitening.whiten(vectors_frame(spark, [None, []])).collect() == []
    assert whitening.whiten(vectors_frame(spark, [[1.0, 2.0]] * 3)).collect() == []
    line = whitening.whiten(vectors_frame(spark, [[1.0, 2.0], [2.0, 4.0], [3.0, 6.0]])).collect()
    assert [r["component"] for r in line] == [1, 1, 1] and abs(line[0]["explained"] - 1) < 1e-12
    # Far beyond the grid: still a result, without an exact deviation.
    huge = whitening.whiten(vectors_frame(spark, [[1e30, 0.0], [-1e30, 1.0], [0.0, 2.0]])).collect()
    assert huge and {r["deviation"] for r in huge if r["vec_id"] == 0} == {None}
