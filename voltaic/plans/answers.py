"""Question-answering jobs over the questions table and recorded model replies."""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltaic.functions.columns import is_filled
from voltaic.functions.lookup import bounded_broadcast
from voltaic.operators import answers as ops
from voltaic.operators import governance as gov
from voltaic.operators.answer_store import answer_requests
from voltaic.operators.models import offline_judge, offline_model
from voltaic.operators.statements import run_for_principals
from voltaic.plans.common import ADMIN, ANALYST, folder_key, load
from voltaic.session import new_run_path, use_utc, work_path


def _latest_sql(purpose: str, keys: str = "question_id") -> str:
    """DuckDB: the latest successful reply of ``purpose`` per key."""
    return f"""(SELECT {keys}, reply, latency_ms FROM (
      SELECT *, row_number() OVER (PARTITION BY {keys} ORDER BY reply_id DESC) AS rn
      FROM model_replies WHERE purpose = '{purpose}' AND error IS NULL) WHERE rn = 1)"""


_STRIP = r"regexp_replace({}, '^\s+|\s+$', '', 'g')"


# ----------------------------------------------------------------- routing

def classify_and_route(spark: SparkSession, data_dir: str, data_enabled: bool = True) -> DataFrame:
    """Each question's classifier label and route (data or general)."""
    return ops.classify_and_route(load(spark, data_dir, "questions", ["question_id"]),
                                  load(spark, data_dir, "model_replies"), data_enabled)


_LABEL = f"upper({_STRIP.format('c.reply')})"
CLASSIFY_AND_ROUTE_SQL = f"""
SELECT q.question_id, {_LABEL} AS label,
       CASE WHEN contains({_LABEL}, 'DATA') THEN 'data' ELSE 'general' END AS route
FROM questions q LEFT JOIN {_latest_sql('classify')} c ON q.question_id = c.question_id
"""


def extract_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """The runnable SELECT in each question's SQL draft reply, or null."""
    return ops.extract_sql(load(spark, data_dir, "model_replies"))


EXTRACT_SQL_SQL = rf"""
WITH s AS (SELECT question_id, {_STRIP.format('reply')} AS s FROM {_latest_sql('draft_sql')}),
b AS (SELECT question_id, s, regexp_extract(s, '(?s)^[^\n]*\n(.*)$', 1) AS body FROM s),
c AS (SELECT question_id,
             CASE WHEN starts_with(s, '```')
                  THEN {_STRIP.format("CASE WHEN contains(body, '```') THEN regexp_extract(body, '(?s)^(.*)```', 1) ELSE body END")}
                  ELSE s END AS cand
      FROM b)
SELECT question_id, CASE WHEN starts_with(upper(cand), 'SELECT') THEN cand END AS sql FROM c
"""


def rows_to_context(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    """The first rows of each text-to-SQL reply as JSON lines."""
    return ops.rows_to_context(load(spark, data_dir, "questions", ["question_id", "nl_sql"]), limit)


ROWS_TO_CONTEXT_SQL = """
WITH q AS (SELECT question_id, coalesce(nl_sql.columns, []) AS cols, nl_sql.rows[1:10] AS rs
           FROM questions WHERE len(coalesce(nl_sql.rows, [])) > 0)
SELECT question_id,
       array_to_string(list_transform(rs, lambda r:
         '{' || array_to_string(list_transform(range(1, len(cols) + 1), lambda i:
           to_json(cols[i]) || ':' || coalesce(CAST(to_json(r[i]) AS VARCHAR), 'null')), ',')
         || '}'), chr(10)) AS context,
       CAST(len(rs) AS INTEGER) AS rows_used
FROM q
"""


# ----------------------------------------------------------------- answers

def _resolved(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.resolve_answers(load(spark, data_dir, "questions", ["question_id", "nl_sql"]),
                               load(spark, data_dir, "model_replies"))


def resolve_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each question's answer source, context kind and answer (service data first, else model)."""
    return _resolved(spark, data_dir).drop("answer_ms")


_HAS_TEXT = "coalesce(nl_sql.answer_text, '') <> ''"
_HAS_ROWS = "len(coalesce(nl_sql.rows, [])) > 0"
_HAS_DATA = f"(nl_sql IS NOT NULL AND ({_HAS_TEXT} OR {_HAS_ROWS} OR coalesce(nl_sql.sql, '') <> ''))"
_RESOLVED_CTE = f"""resolved AS (
  SELECT q.question_id, CASE WHEN {_HAS_DATA} THEN 'nl_sql' ELSE 'model' END AS source,
         CASE WHEN NOT {_HAS_DATA} THEN NULL WHEN {_HAS_TEXT} THEN 'text'
              WHEN {_HAS_ROWS} THEN 'rows' ELSE 'sql' END AS context_kind,
         CASE WHEN {_HAS_DATA} THEN s.reply ELSE g.reply END AS answer, nl_sql.sql AS sql,
         CASE WHEN {_HAS_DATA} THEN s.latency_ms ELSE g.latency_ms END AS answer_ms
  FROM questions q LEFT JOIN {_latest_sql('summary')} s ON q.question_id = s.question_id
                   LEFT JOIN {_latest_sql('general')} g ON q.question_id = g.question_id)"""
RESOLVE_ANSWERS_SQL = f"""
WITH {_RESOLVED_CTE}
SELECT question_id, source, context_kind, answer, sql FROM resolved
"""


def _traces(spark: SparkSession, data_dir: str) -> DataFrame:
    questions = load(spark, data_dir, "questions", ["question_id", "user_name", "session_id"])
    replies = load(spark, data_dir, "model_replies")
    routed = ops.classify_and_route(questions, replies)
    classify_ms = ops.latest_replies(replies, "classify").select(
        "question_id", F.col("latency_ms").alias("classify_ms"))
    return ops.build_traces(questions, routed, _resolved(spark, data_dir), classify_ms)


def append_run(df: DataFrame, table: str) -> DataFrame:
    """Append ``df`` to ``table`` as a new ``run_id`` partition and return what was written.

    Returning the written partition means callers read the stored rows
    instead of recomputing the plan a second time.
    """
    path = f"{table}/run_id={uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def build_traces(spark: SparkSession, data_dir: str, trace_table: str | None = None) -> DataFrame:
    """One audit trace per question, appended to the trace table."""
    trace_table = trace_table or work_path(spark, "tables", folder_key(data_dir), "traces")
    return append_run(_traces(spark, data_dir), trace_table)


_SECS = ("round(CAST((coalesce(c.latency_ms, 0) + coalesce(r.answer_ms, 0)) / 1000.0 "
         "AS DECIMAL(38,10)), 2)")
BUILD_TRACES_SQL = f"""
WITH {_RESOLVED_CTE}
SELECT q.question_id, q.user_name AS user, q.session_id AS session,
       CASE WHEN contains({_LABEL}, 'DATA') THEN 'data' ELSE 'general' END AS routing_decision,
       r.source AS source_used, CAST({_SECS} AS DOUBLE) AS response_time_sec,
       CASE WHEN coalesce(r.sql, '') <> '' THEN r.sql ELSE 'N/A' END AS sql,
       '[' || r.source || ' ' || printf('%.2f', {_SECS}) || 's] ' || coalesce(r.answer, '')
         AS answer_text
FROM questions q LEFT JOIN {_latest_sql('classify')} c ON q.question_id = c.question_id
                 LEFT JOIN resolved r ON q.question_id = r.question_id
"""


# -------------------------------------------------------------- evaluation

def answer_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict, pass and rationale per question and scorer from judge replies."""
    return ops.answer_evaluation(load(spark, data_dir, "model_replies"))


_HEAD = "lower(" + _STRIP.format("split_part(reply, '|', 1)") + ")"
ANSWER_EVALUATION_SQL = f"""
SELECT question_id, scorer, CASE WHEN {_HEAD} IN ('yes', 'no') THEN {_HEAD} END AS verdict,
       CASE WHEN {_HEAD} IN ('yes', 'no') THEN {_HEAD} = 'yes' END AS passed,
       CASE WHEN strpos(reply, '|') > 0
            THEN {_STRIP.format("substr(reply, strpos(reply, '|') + 1)")} END AS rationale
FROM {_latest_sql('judge', 'question_id, scorer')}
"""


def judge_resolved_answers(spark: SparkSession, data_dir: str, judge_fn=offline_judge) -> DataFrame:
    """Score each question's resolved answer under every scorer with a judge model.

    Where recorded judge verdicts are missing, this produces them: the
    answer chosen by ``resolve_answers`` is judged per guideline set.
    """
    questions = load(spark, data_dir, "questions", ["question_id", "message"])
    resolved = _resolved(spark, data_dir).select("question_id", "answer")
    return ops.judge_answers(questions.join(resolved, "question_id", "left"), judge_fn)


def judge_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per question: scorer votes and whether they agree (all pass, all fail, split)."""
    return ops.judge_agreement(answer_evaluation(spark, data_dir))


JUDGE_AGREEMENT_SQL = f"""
WITH e AS ({ANSWER_EVALUATION_SQL}),
c AS (SELECT question_id, count(*) AS scorers, count(*) FILTER (WHERE passed) AS passed,
             count(*) FILTER (WHERE verdict = 'no') AS failed,
             count(*) FILTER (WHERE verdict IS NULL) AS unreadable
      FROM e GROUP BY question_id)
SELECT *, CASE WHEN passed = scorers THEN 'all_pass' WHEN failed = scorers THEN 'all_fail'
               ELSE 'split' END AS agreement
FROM c
"""


def scorer_pass_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pass rate per scorer over all evaluated answers."""
    return ops.scorer_pass_rates(answer_evaluation(spark, data_dir))


SCORER_PASS_RATES_SQL = f"""
WITH e AS ({ANSWER_EVALUATION_SQL})
SELECT scorer, count(verdict) AS evaluated, count(*) FILTER (WHERE passed) AS passed,
       count(*) FILTER (WHERE verdict IS NULL) AS unreadable,
       CAST(count(*) FILTER (WHERE passed) AS DOUBLE) / NULLIF(count(verdict), 0) AS pass_rate
FROM e GROUP BY scorer
"""


# --------------------------------------------------------------- questions

def frequent_questions(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The most often asked questions after normalising case and white space."""
    return ops.frequent_questions(load(spark, data_dir, "questions", ["message", "user_name"]), k)


FREQUENT_QUESTIONS_SQL = r"""
WITH n AS (SELECT lower(regexp_replace(message, '^[\s\x{3000}]+|[\s\x{3000}]+$', '', 'g'))
                    AS message_norm, user_name FROM questions),
g AS (SELECT message_norm, count(*) AS asks, count(DISTINCT user_name) AS users
      FROM n WHERE length(message_norm) > 0 GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY asks DESC, message_norm) AS INTEGER) AS rank,
       message_norm, asks, users
FROM g ORDER BY asks DESC, message_norm LIMIT 20
"""


def session_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per chat session: questions, users, time span and service answers."""
    return ops.session_activity(load(spark, data_dir, "questions"))


SESSION_ACTIVITY_SQL = f"""
SELECT session_id, count(*) AS questions, count(DISTINCT user_name) AS users,
       min(asked_at AT TIME ZONE 'UTC') AS first_asked, max(asked_at AT TIME ZONE 'UTC') AS last_asked,
       count(*) FILTER (WHERE nl_sql IS NOT NULL AND ({_HAS_TEXT} OR {_HAS_ROWS}))
         AS answered_by_service
FROM questions GROUP BY session_id
"""


# ------------------------------------------------------ model-backed jobs

QUESTION_TEMPLATE = ("You answer questions about an electric-vehicle fleet. "
                     "Question: %s")


def generate_answers(spark: SparkSession, data_dir: str, model_fn=offline_model,
                     max_tokens: int = 500) -> DataFrame:
    """Render a prompt per question and call ``model_fn`` on Arrow batches."""
    questions = load(spark, data_dir, "questions", ["question_id", "message"])
    return ops.generate(questions, QUESTION_TEMPLATE, ["message"], model_fn,
                        keep=["question_id"], max_tokens=max_tokens)


def governed_views(spark: SparkSession, data_dir: str,
                   who: gov.Principal = ANALYST) -> dict[str, DataFrame]:
    """The tables generated SQL may read, as ``who`` may see them, in a session of their own."""
    spark = spark.newSession()
    use_utc(spark)
    return {"telemetry": gov.governed(load(spark, data_dir, "telemetry"), who),
            "fleet": load(spark, data_dir, "fleet"),
            "trips": load(spark, data_dir, "trips")}


def run_generated_sql(spark: SparkSession, data_dir: str, who: gov.Principal = ANALYST,
                      limit: int = 10) -> DataFrame:
    """Run each accepted drafted SELECT on the governed views, keeping up to ten rows."""
    statements = ops.extract_sql(load(spark, data_dir, "model_replies"))
    ran = ops.run_statements(statements, governed_views(spark, data_dir, who),
                             new_run_path(spark, "statements"), limit)
    return ran.select("question_id", "sql", "columns", "rows", "error",
                      (F.coalesce(F.size("rows"), F.lit(0)) > 0).alias("has_result"))


def resolve_answers_app(spark: SparkSession, data_dir: str,
                        who: gov.Principal = ANALYST) -> DataFrame:
    """Answers by the chat app's order: service reply, drafted SQL run directly, general.

    Tier 1 uses the text-to-SQL reply only when it has no error and holds
    answer text or rows; tier 2 runs the model's drafted SELECT on the
    governed views; tier 3 is the general answer.  A tier is only worked
    out for questions earlier tiers left unresolved.
    """
    questions = load(spark, data_dir, "questions", ["question_id", "nl_sql"])
    replies = load(spark, data_dir, "model_replies")
    summary = ops.latest_replies(replies, "summary").select(
        "question_id", F.col("reply").alias("summary"))
    general = ops.latest_replies(replies, "general").select(
        "question_id", F.col("reply").alias("general"))
    no_error = ~is_filled("nl_sql.error")
    text = F.col("nl_sql.answer_text")
    rows_ctx = ops.rows_as_json_lines(F.coalesce(F.col("nl_sql.columns"),
                                                 F.array().cast("array<string>")),
                                      F.col("nl_sql.rows"), 10)
    tier1_ctx = F.when(no_error & is_filled(text), text) \
        .when(no_error & (F.coalesce(F.size("nl_sql.rows"), F.lit(0)) > 0), rows_ctx)
    staged = questions.select("question_id", F.col("nl_sql.sql").alias("service_sql"),
                              tier1_ctx.alias("service_context"))
    unresolved = staged.filter(F.col("service_context").isNull()).select("question_id")
    drafts = ops.extract_sql(replies).join(unresolved, "question_id", "left_semi")
    ran = ops.run_statements(drafts, governed_views(spark, data_dir, who), new_run_path(spark, "statements"))
    direct = ran.filter(F.coalesce(F.size("rows"), F.lit(0)) > 0).select(
        "question_id", F.col("sql").alias("direct_sql"),
        ops.rows_as_json_lines(F.col("columns"), F.col("rows"), 10).alias("direct_context"))
    joined = (staged.join(direct, "question_id", "left")
              .join(summary, "question_id", "left").join(general, "question_id", "left"))
    has1, has2 = F.col("service_context").isNotNull(), F.col("direct_context").isNotNull()
    context = F.coalesce("service_context", "direct_context")
    summarised = F.when(is_filled("summary"), F.col("summary")).otherwise(context)
    return joined.select(
        "question_id",
        F.when(has1, F.lit("nl_sql")).when(has2, F.lit("sql_direct")).otherwise(F.lit("model"))
        .alias("source"),
        context.alias("context"),
        F.when(has1 | has2, summarised).otherwise(F.col("general")).alias("answer"),
        F.when(has1, F.col("service_sql")).when(has2, F.col("direct_sql")).alias("sql"))


def question_answering_batch(spark: SparkSession, data_dir: str, who: gov.Principal = ANALYST,
                             trace_table: str | None = None) -> DataFrame:
    """Answer a table of questions end to end and store the traces.

    Classify and route; on the data route take the text-to-SQL reply's
    text, else its rows, else run its SQL on the governed views (an error
    becomes the context); summarise, or fall back to the general answer;
    write one trace per question.
    """
    questions = load(spark, data_dir, "questions")
    replies = load(spark, data_dir, "model_replies")
    routed = ops.classify_and_route(questions, replies)
    data_q = questions.join(routed.filter(F.col("route") == ops.DATA_ROUTE)
                            .select("question_id"), "question_id", "left_semi")
    text, rows = F.col("nl_sql.answer_text"), F.col("nl_sql.rows")
    cols = F.coalesce(F.col("nl_sql.columns"), F.array().cast("array<string>"))
    staged = data_q.select(
        "question_id", F.col("nl_sql.sql").alias("sql"),
        F.when(is_filled(text), text)
        .when(F.coalesce(F.size(rows), F.lit(0)) > 0, ops.rows_as_json_lines(cols, rows, 10))
        .alias("service_context"))
    to_run = staged.filter(F.col("service_context").isNull() & is_filled("sql")).select(
        "question_id", "sql")
    ran = ops.run_statements(to_run, governed_views(spark, data_dir, who),
                             new_run_path(spark, "statements")).select(
        "question_id",
        F.when(F.coalesce(F.size("rows"), F.lit(0)) > 0,
               ops.rows_as_json_lines(F.col("columns"), F.col("rows"), 10))
        .otherwise(F.concat(F.lit("SQL error: "), F.coalesce("error", F.lit("no rows"))))
        .alias("run_context"))
    contexts = staged.join(ran, "question_id", "left").select(
        "question_id", "sql", F.coalesce("service_context", "run_context").alias("context"))
    summary = ops.latest_replies(replies, "summary").select(
        "question_id", F.col("reply").alias("summary"), F.col("latency_ms").alias("summary_ms"))
    general = ops.latest_replies(replies, "general").select(
        "question_id", F.col("reply").alias("general"), F.col("latency_ms").alias("general_ms"))
    has_ctx = F.col("context").isNotNull()
    answers = (questions.select("question_id").join(contexts, "question_id", "left")
               .join(summary, "question_id", "left").join(general, "question_id", "left")
               .select("question_id", "context",
                       F.when(has_ctx, F.lit("nl_sql")).otherwise(F.lit("model")).alias("source"),
                       F.when(has_ctx, F.col("summary")).otherwise(F.col("general")).alias("answer"),
                       "sql",
                       F.when(has_ctx, F.col("summary_ms")).otherwise(F.col("general_ms"))
                       .alias("answer_ms")))
    classify_ms = ops.latest_replies(replies, "classify").select(
        "question_id", F.col("latency_ms").alias("classify_ms"))
    traces = ops.build_traces(questions, routed, answers, classify_ms)
    trace_table = trace_table or work_path(spark, "tables", folder_key(data_dir), "qa_traces")
    return append_run(traces.join(answers.select("question_id", "context"), "question_id", "left"),
                      trace_table)


def compare_providers(spark: SparkSession, data_dir: str, model_fn=offline_model,
                      max_tokens: int = 500) -> DataFrame:
    """Send each distinct logged prompt to every available provider; answers, tokens and cost side by side.

    Prompts come from the gateway usage log.  ``model_fn`` gets ``provider`` and ``model`` with each
    call.  A failed call keeps its row, without answer, tokens and cost.
    """
    offers = load(spark, data_dir, "price_list").filter(F.col("available")).select(
        "provider", "model", "cost_per_1k_in", "cost_per_1k_out")
    prompts = load(spark, data_dir, "gateway_usage", ["prompt"]).distinct()
    # Every pair is wanted here; it is one call each.
    answered = ops.generate(prompts.crossJoin(bounded_broadcast(offers)), "%s", ["prompt"], model_fn,
                            keep=offers.columns, max_tokens=max_tokens, route=["provider", "model"])
    fine = F.col("error").isNull()
    tokens_in, tokens_out = F.when(fine, F.col("prompt_tokens")), F.when(fine, F.col("completion_tokens"))
    cost = (tokens_in.cast("decimal(20,0)") * F.col("cost_per_1k_in")
            + tokens_out.cast("decimal(20,0)") * F.col("cost_per_1k_out")) / 1000
    return answered.select("prompt", "provider", "model", F.when(fine, F.col("text")).alias("answer"),
                           tokens_in.alias("input_tokens"), tokens_out.alias("output_tokens"),
                           cost.cast("double").alias("cost_usd"))


def answers_from_store(spark: SparkSession, data_dir: str, model_fn=offline_model, model: str = "offline",
                       max_tokens: int = 500, system: str | None = None, store: str | None = None) -> DataFrame:
    """Answers to all gateway requests; a request that was ever answered is not sent again.

    The store lasts between runs.  By default it lies below the shared folder.
    """
    requests = load(spark, data_dir, "gateway_payload", ["request_id", "logged_ms", "request"])
    return answer_requests(requests, store or work_path(spark, "tables", "answer_store"), model_fn, model,
                           max_tokens, system)


GOVERNED_READINGS = """
SELECT t.location, f.model, count(*) AS readings, count(DISTINCT t.vehicle_id) AS vehicles
FROM telemetry t LEFT JOIN fleet f ON t.vehicle_id = f.vehicle_id
GROUP BY t.location, f.model"""


def governed_sql_by_principal(spark: SparkSession, data_dir: str, statement: str = GOVERNED_READINGS,
                              principals: Mapping[str, gov.Principal] = MappingProxyType(
                                  {"admin": ADMIN, "analyst": ANALYST})) -> DataFrame:
    """One SQL statement over telemetry and fleet, as each principal may see them.

    A statement that reads anything else or runs code outside SQL is refused.
    """
    views = {name: governed_views(spark, data_dir, who) for name, who in principals.items()}
    return run_for_principals(statement, {name: {table: seen[table] for table in ("telemetry", "fleet")}
                                          for name, seen in views.items()})


GOVERNED_SQL_BY_PRINCIPAL_SQL = """
WITH seen AS (
  SELECT 'admin' AS principal, location, vehicle_id FROM telemetry
  UNION ALL SELECT 'analyst', location, 'VH-***' FROM telemetry WHERE location = '東京')
SELECT principal, location, model, count(*) AS readings, count(DISTINCT s.vehicle_id) AS vehicles
FROM seen s LEFT JOIN fleet f ON s.vehicle_id = f.vehicle_id
GROUP BY principal, location, model
"""
