"""Retrieved passages against all pairs.  Vectors of the small tests are made up."""

from __future__ import annotations

import math

import numpy as np
import pytest

from voltaic.operators import retrieval as ops
from voltaic.plans import retrieval as jobs


def exact_best(rows, k):
    """Per question the similarities of all other rows of the same length, best first."""
    ids = np.array([i for i, _ in rows])
    units = ops.unit_rows(np.array([v for _, v in rows], float))
    scores = units @ units.T
    np.fill_diagonal(scores, -np.inf)
    return {int(q): np.sort(line)[::-1][:k] for q, line in zip(ids, scores, strict=True)}


def recall(found, best):
    hits = sum(r["similarity"] >= best[r["question_id"]][-1] - 1e-12 for r in found)
    return hits / sum(map(len, best.values()))


@pytest.mark.parametrize("clustered", [True, False])
def test_retrieval_reaches_all_pairs(spark, scratch, monkeypatch, clustered):
    monkeypatch.setattr(ops, "PER_PIVOT", 40)
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((30, 16)) * (4 if clustered else 0)
    rows = [(i, (centres[i % 30] + rng.standard_normal(16)).tolist()) for i in range(1500)]
    df = spark.createDataFrame(rows, "vec_id bigint, vector array<double>")
    found = ops.retrieve_passages(df, f"{scratch}/run").collect()
    assert len(found) == 1500 * 5 and len({(r["question_id"], r["passage_id"]) for r in found}) == 1500 * 5
    assert all(r["question_id"] != r["passage_id"] for r in found)
    assert recall(found, exact_best(rows, 5)) >= 0.97


def test_odd_vectors(spark, scratch):
    rows = [(i, [1.0, float(i)]) for i in range(4)] + [(10, [1.0, 2.0, 3.0]), (11, [2.0, 4.0, 6.0]), (12, [1.0]),
            (13, None), (14, []), (15, [0.0, 0.0]), (16, [math.nan, 1.0]), (17, [None, 1.0]), (18, [math.inf, 1.0])]
    df = spark.createDataFrame(rows, "vec_id bigint, vector array<float>")
    found = {}
    for r in ops.retrieve_passages(df, f"{scratch}/run").orderBy("question_id", "rank").collect():
        found.setdefault(r["question_id"], []).append(r["passage_id"])
    assert found == {0: [1, 2, 3], 1: [2, 3, 0], 2: [3, 1, 0], 3: [2, 1, 0], 10: [11], 11: [10]}
    assert ops.retrieve_passages(df.limit(0), f"{scratch}/none").collect() == []


def test_job_on_given_vectors(spark, odd_dir):
    rows = [(r[0], r[1]) for r in spark.read.parquet(f"{odd_dir}/embeddings.parquet")
            .where(ops.usable("embedding")).select("vec_id", "embedding").collect()]
    assert recall(jobs.passage_retrieval(spark, odd_dir).collect(), exact_best(rows, 5)) >= 0.95
