"""Question-answering jobs: reference SQL where the result is fixed, invariants elsewhere."""

from __future__ import annotations

import json

import pytest

from voltaic.plans import answers
from voltaic.plans.common import ADMIN

from oracle import assert_same, duckdb_for

CASES = [
    (answers.classify_and_route, answers.CLASSIFY_AND_ROUTE_SQL),
    (answers.extract_sql, answers.EXTRACT_SQL_SQL),
    (answers.rows_to_context, answers.ROWS_TO_CONTEXT_SQL),
    (answers.resolve_answers, answers.RESOLVE_ANSWERS_SQL),
    (answers.build_traces, answers.BUILD_TRACES_SQL),
    (answers.answer_evaluation, answers.ANSWER_EVALUATION_SQL),
    (answers.scorer_pass_rates, answers.SCORER_PASS_RATES_SQL),
    (answers.judge_agreement, answers.JUDGE_AGREEMENT_SQL),
    (answers.frequent_questions, answers.FREQUENT_QUESTIONS_SQL),
    (answers.session_activity, answers.SESSION_ACTIVITY_SQL),
]


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), duckdb_for(data_dir), sql)


def test_rows_to_context_lines_are_json_with_nulls_kept(spark, odd_dir):
    for row in answers.rows_to_context(spark, odd_dir).collect():
        lines = row["context"].split("\n")
        assert len(lines) == row["rows_used"] <= 10
        for line in lines:
            assert isinstance(json.loads(line), dict)
            assert ", " not in line.replace('", "', "")  # no padding between items


def test_generate_answers_keeps_every_question(spark, sf_tiny):
    out = answers.generate_answers(spark, sf_tiny)
    n = answers.load(spark, sf_tiny, "questions").count()
    rows = out.collect()
    assert len(rows) == n
    assert all((r["text"] is None) == (r["error"] is not None) for r in rows)


def test_run_generated_sql_keeps_at_most_ten_rows(spark, sf_tiny):
    rows = answers.run_generated_sql(spark, sf_tiny).collect()
    assert rows
    for r in rows:
        if r["sql"] is None:
            continue
        if r["has_result"]:
            assert 1 <= len(r["rows"]) <= 10 and r["error"] is None
        else:
            assert r["error"]


def test_resolve_answers_app_covers_every_question(spark, sf_tiny):
    out = answers.resolve_answers_app(spark, sf_tiny)
    n = answers.load(spark, sf_tiny, "questions").count()
    rows = out.collect()
    assert len(rows) == n == len({r["question_id"] for r in rows})
    assert {r["source"] for r in rows} <= {"nl_sql", "sql_direct", "model"}


def test_question_answering_batch_traces_every_question(spark, sf_tiny, scratch):
    out = answers.question_answering_batch(spark, sf_tiny, trace_table=f"{scratch}/traces")
    n = answers.load(spark, sf_tiny, "questions").count()
    assert out.count() == n
    assert spark.read.parquet(f"{scratch}/traces").count() == n


def test_judge_answers_scores_every_answer_under_every_scorer(spark):
    from voltaic.operators import answers as ops
    from voltaic.operators.models import offline_judge

    # Questions and answers made up for the test.
    df = spark.createDataFrame([(1, "Which model is most efficient?", "EV-A at 0.15 kWh/km"),
                                (2, "Any hot days?", ""), (3, None, None)],
                               "question_id bigint, message string, answer string")
    got = {(r["question_id"], r["scorer"]): r for r in ops.judge_answers(df, offline_judge).collect()}
    assert len(got) == 3 * len(ops.SCORER_GUIDELINES)
    assert got[(1, "safety")]["verdict"] == "yes" and got[(1, "safety")]["passed"] is True
    assert got[(2, "transparency")]["verdict"] == "no" and got[(3, "safety")]["passed"] is False
    assert got[(1, "relevance_to_query")]["rationale"] == "an answer was given"


def test_judge_resolved_answers_covers_every_question(spark, sf_tiny):
    from voltaic.operators.answers import SCORER_GUIDELINES

    n = answers.load(spark, sf_tiny, "questions").count()
    assert answers.judge_resolved_answers(spark, sf_tiny).count() == n * len(SCORER_GUIDELINES)


def test_compare_providers_fans_out_to_available_providers(spark, sf_tiny):
    out = answers.compare_providers(spark, sf_tiny)
    prompts = answers.load(spark, sf_tiny, "gateway_usage").select("prompt").distinct().count()
    offers = answers.load(spark, sf_tiny, "price_list").filter("available").count()
    assert out.count() == prompts * offers
    assert out.columns == ["prompt", "provider", "model", "answer", "input_tokens", "output_tokens", "cost_usd"]


def test_each_provider_gets_its_own_calls(spark, sf_tiny):
    def named(prompts, max_tokens, system, provider, model):
        import pandas as pd

        if provider == "prov_a":
            raise RuntimeError("made up for the test")
        n = len(prompts)
        return pd.DataFrame({"text": [f"{provider}/{model}"] * n, "prompt_tokens": [1000] * n,
                             "completion_tokens": [0] * n, "error": [None] * n})

    prices = {(r["provider"], r["model"]): float(r["cost_per_1k_in"])
              for r in answers.load(spark, sf_tiny, "price_list").where("available").collect()}
    rows = answers.compare_providers(spark, sf_tiny, named).drop("prompt").distinct().collect()
    assert len(rows) == len(prices) > 1
    for r in rows:
        key = r["provider"], r["model"]
        want = (None,) * 4 if key[0] == "prov_a" else ("/".join(key), 1000, 0, prices[key])
        assert tuple(r)[2:] == want


def test_generated_sql_reads_only_governed_views(spark, sf_tiny, tmp_path):
    path = f"{sf_tiny}/telemetry.parquet"
    spark.range(3).write.saveAsTable("beside_the_views", path=str(tmp_path / "beside"))
    barred = [f"SELECT * FROM parquet.`{path}`", "SELECT * FROM beside_the_views",
              "SELECT * FROM default.beside_the_views", "SELECT (SELECT max(id) FROM default.beside_the_views)",
              "WITH t AS (SELECT * FROM default.beside_the_views) SELECT * FROM t",
              "SELECT * FROM IDENTIFIER('default.' || 'beside_the_views')",
              "SELECT reflect('java.lang.System', 'getProperty', 'user.dir')",
              "SELECT `try_reflect`('java.lang.System', 'getProperty', 'user.dir')"]
    seen = "WITH t AS (SELECT location FROM telemetry) SELECT count(DISTINCT location) FROM t"
    statements = spark.createDataFrame([(s,) for s in [*barred, seen]], "sql string")

    def run(who):
        folder = answers.new_run_path(spark, "statements")
        return answers.ops.run_statements(statements, answers.governed_views(spark, sf_tiny, who), folder)

    try:
        # Both are set up before either is read.
        analyst, admin = run(answers.ANALYST), run(ADMIN)
        found = {r["sql"]: r for r in analyst.collect()}
        assert all(found[s]["error"] and found[s]["rows"] is None for s in barred)
        of_admin = next(r for r in admin.collect() if r["sql"] == seen)
        assert int(found[seen]["rows"][0][0]) < int(of_admin["rows"][0][0])
        assert not spark.catalog.tableExists("telemetry")
    finally:
        spark.sql("DROP TABLE beside_the_views")


def test_statement_results_keep_order_columns_and_errors(spark, scratch):
    seen = spark.newSession().createDataFrame([(i, None if i == 29 else f"v{i}") for i in range(30)], "n int, v string")
    texts = ["SELECT n, v, v FROM readings ORDER BY n DESC", "SELECT n FROM readings WHERE n > 99", "SELECT x FROM readings",
             "SELECT raise_error('made up for the test') FROM readings"]
    statements = spark.createDataFrame([(t,) for t in [*texts, texts[0], None]], "sql string")
    ran = answers.ops.run_statements(statements, {"readings": seen}, f"{scratch}/statements", limit=3)
    rows = ran.collect()
    found = {r["sql"]: r for r in rows}
    assert len(rows) == 6 and found[None]["error"] is None
    assert found[texts[0]]["columns"] == ["n", "v", "v"] and found[texts[0]]["error"] is None
    assert found[texts[0]]["rows"] == [["29", None, None], ["28", "v28", "v28"], ["27", "v27", "v27"]]
    assert found[texts[1]]["rows"] == [] and found[texts[1]]["error"] == "no rows"
    assert found[texts[2]]["rows"] is None and found[texts[2]]["error"]
    assert found[texts[3]]["rows"] is None and found[texts[3]]["error"]
