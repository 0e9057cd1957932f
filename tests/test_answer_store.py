"""The answer store: calls are counted in a file, since they happen in other processes."""

from __future__ import annotations

import pandas as pd

from voltaic.operators.answer_store import answer_requests
from voltaic.plans import answers as jobs

REQUESTS = "request_id string, logged_ms bigint, request string"


def counting_model(log, failing=()):
    def model(prompts, max_tokens, system=None):
        with open(log, "a", encoding="utf-8") as file:
            file.writelines(f"{p}\n" for p in prompts)
        bad = [p in failing for p in prompts]
        return pd.DataFrame({"text": [None if b else f"re: {p}" for p, b in zip(prompts, bad, strict=True)],
                             "prompt_tokens": 1, "completion_tokens": 1,
                             "error": ["made up for the test" if b else None for b in bad]})

    return model


def calls(log):
    with open(log, encoding="utf-8") as file:
        return sorted(file.read().split())


def test_no_request_is_asked_twice(spark, scratch):
    log, store = f"{scratch}/calls", f"{scratch}/store"
    df = spark.createDataFrame([("b", 5, "x"), ("a", 5, "x"), ("c", 1, "y"), ("d", 2, "z"), ("e", 3, None)], REQUESTS)

    def run(rows, failing=(), **settings):
        found = answer_requests(rows, store, counting_model(log, failing), **{"model": "m", **settings})
        found.count()
        return {r["request_id"]: (r["asked_as"], r["answer"]) for r in found.collect()}

    first = run(df, failing=("z",))
    assert first == {"a": ("a", "re: x"), "b": ("a", "re: x"), "c": ("c", "re: y"), "d": ("d", None), "e": ("e", None)}
    assert calls(log) == ["x", "y", "z"]
    more = df.union(spark.createDataFrame([("f", 0, "x"), ("g", 9, "w")], REQUESTS))
    second = run(more)
    assert second["a"] == second["f"] == ("f", "re: x") and second["d"] == ("d", "re: z")
    assert calls(log) == ["w", "x", "y", "z", "z"]
    run(df, model="other")
    run(df, max_tokens=7)
    assert len(calls(log)) == 5 + 3 + 3


def test_all_gateway_requests_are_answered(spark, sf_tiny, scratch):
    payload = jobs.load(spark, sf_tiny, "gateway_payload", ["request"])
    log = f"{scratch}/calls"
    for _ in range(2):
        found = jobs.answers_from_store(spark, sf_tiny, counting_model(log), store=f"{scratch}/store")
        assert found.count() == payload.count() and found.where("answer is null").count() == 0
    distinct = payload.distinct().count()
    assert found.select("asked_as").distinct().count() == distinct
    with open(log, encoding="utf-8") as file:
        assert sum(1 for line in file if line.startswith("{")) == distinct
