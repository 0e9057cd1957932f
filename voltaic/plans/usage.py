"""Gateway usage jobs: the usage report log and the gateway request log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from voltaic.operators import governance as gov
from voltaic.operators import usage as ops
from voltaic.plans.common import dround, load

HOT_USER = "fleet.bot@ops.example"


# ---------------------------------------------------------------- usage log

def usage_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """The usage log with typed request time, date, hour and total tokens."""
    return ops.enrich_usage(load(spark, data_dir, "gateway_usage"))


_PARSED_TIME = "try_strptime(request_time, '%Y-%m-%d %H:%M:%S')"
USAGE_ENRICHED_SQL = f"""
SELECT request_id, {_PARSED_TIME} AS request_time, CAST({_PARSED_TIME} AS DATE) AS date,
       CAST(hour({_PARSED_TIME}) AS INTEGER) AS hour, user_name, model, prompt_tokens,
       completion_tokens, prompt_tokens + completion_tokens AS total_tokens, status_code,
       latency_ms
FROM gateway_usage
"""


def daily_usage(spark: SparkSession, data_dir: str,
                usd_per_token: float = ops.USD_PER_TOKEN) -> DataFrame:
    """Requests, tokens and flat-rate estimated cost per day."""
    return ops.daily_usage(load(spark, data_dir, "gateway_usage", ["date", "total_tokens"]),
                           usd_per_token)


DAILY_USAGE_SQL = """
SELECT date, count(*) AS requests, CAST(sum(total_tokens) AS BIGINT) AS total_tokens,
       CAST(round(CAST(sum(total_tokens) AS DECIMAL(38,4)) * 0.0001, 4) AS DOUBLE) AS est_cost_usd
FROM gateway_usage GROUP BY date ORDER BY date
"""


def user_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests, tokens and mean latency per user, heaviest first."""
    return ops.user_usage(load(spark, data_dir, "gateway_usage",
                               ["user_name", "total_tokens", "latency_ms"]))


USER_USAGE_SQL = f"""
SELECT user_name, count(*) AS request_count, CAST(sum(total_tokens) AS BIGINT) AS total_tokens,
       {dround('avg(latency_ms)', 0)} AS avg_latency_ms
FROM gateway_usage GROUP BY user_name ORDER BY total_tokens DESC, user_name
"""


def hourly_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests and mean latency per hour of day."""
    return ops.hourly_usage(load(spark, data_dir, "gateway_usage", ["hour", "latency_ms"]))


HOURLY_USAGE_SQL = f"""
SELECT hour, count(*) AS requests, {dround('avg(latency_ms)', 0)} AS avg_latency_ms
FROM gateway_usage GROUP BY hour ORDER BY hour
"""


def status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per status code, the code as text."""
    return ops.status_counts(load(spark, data_dir, "gateway_usage", ["status_code"]))


STATUS_COUNTS_SQL = """
SELECT CAST(status_code AS VARCHAR) AS status_code, count(*) AS count
FROM gateway_usage GROUP BY 1
"""


def status_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of requests per status code (the error-rate tile)."""
    return ops.status_share(load(spark, data_dir, "gateway_usage", ["status_code"]))


STATUS_SHARE_SQL = f"""
SELECT status_code, count(*) AS count,
       {dround('count(*) * 100.0 / sum(count(*)) OVER ()', 1)} AS pct
FROM gateway_usage GROUP BY status_code ORDER BY status_code
"""


def rate_limit_audit(spark: SparkSession, data_dir: str, calls: int = 100,
                     period: str = "1 minute") -> DataFrame:
    """Requests beyond the per-user quota of ``calls`` per ``period``."""
    return ops.rate_limit_audit(
        load(spark, data_dir, "gateway_usage", ["request_id", "user_name", "request_time"]),
        calls, period)


RATE_LIMIT_AUDIT_SQL = f"""
WITH r AS (SELECT request_id, user_name, date_trunc('minute', {_PARSED_TIME}) AS window_start,
                  {_PARSED_TIME} AS ts
           FROM gateway_usage WHERE {_PARSED_TIME} IS NOT NULL),
n AS (SELECT request_id, user_name, window_start,
             row_number() OVER (PARTITION BY user_name, window_start ORDER BY ts, request_id)
               AS call_number
      FROM r)
SELECT request_id, user_name, window_start, CAST(call_number AS BIGINT) AS call_number
FROM n WHERE call_number > 100
"""


def user_rejection_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: rejected (429) requests and their share."""
    return ops.user_rejection_rate(
        load(spark, data_dir, "gateway_usage", ["user_name", "status_code", "total_tokens"]))


USER_REJECTION_RATE_SQL = f"""
SELECT user_name, count(*) AS requests, count(*) FILTER (WHERE status_code = 429) AS rejected,
       {dround('count(*) FILTER (WHERE status_code = 429) * 100.0 / count(*)', 1)} AS rejected_pct,
       CAST(coalesce(sum(total_tokens) FILTER (WHERE status_code = 429), 0) AS BIGINT)
         AS rejected_tokens
FROM gateway_usage GROUP BY user_name ORDER BY rejected DESC, user_name
"""


def latency_percentiles_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate p50, p95 and p99 latency per model endpoint."""
    return ops.latency_percentiles(load(spark, data_dir, "gateway_usage", ["model", "latency_ms"]))


def daily_active_users_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct users per day of the usage log."""
    return ops.daily_active_users(load(spark, data_dir, "gateway_usage", ["date", "user_name"]))


# ------------------------------------------------------- gateway request log

def usage_by_minute(spark: SparkSession, data_dir: str, limit: int = 20) -> DataFrame:
    """Newest per-minute request counts and tokens by status code."""
    return ops.usage_by_minute(load(spark, data_dir, "gateway_payload"), limit)


USAGE_BY_MINUTE_SQL = """
SELECT strftime(date_trunc('minute', epoch_ms(timestamp_ms)), '%Y-%m-%d %H:%M') AS time_bucket,
       status_code, count(*) AS request_count, CAST(sum(total_tokens) AS BIGINT) AS total_tokens
FROM gateway_payload WHERE timestamp_ms IS NOT NULL
GROUP BY 1, 2 ORDER BY 1 DESC, 2 ASC LIMIT 20
"""


def user_requests(spark: SparkSession, data_dir: str, user: str = HOT_USER) -> DataFrame:
    """One caller's requests from the shared gateway log."""
    return ops.requests_for_user(load(spark, data_dir, "gateway_payload"), user)


USER_REQUESTS_SQL = f"""
SELECT request_id, client_user_id, timestamp_ms, status_code, total_tokens, execution_ms
FROM gateway_payload WHERE client_user_id = '{HOT_USER}'
"""


def chargeback_by_tag(spark: SparkSession, data_dir: str, tag_key: str = "team",
                      usd_per_token: float = ops.USD_PER_TOKEN) -> DataFrame:
    """Estimated gateway spend per usage-tag value."""
    return ops.chargeback(load(spark, data_dir, "gateway_payload", ["usage_tags", "total_tokens"]),
                          tag_key, usd_per_token)


CHARGEBACK_BY_TAG_SQL = """
SELECT NULLIF(usage_tags['team'], '') AS tag_value, count(*) AS requests,
       CAST(coalesce(sum(total_tokens), 0) AS BIGINT) AS total_tokens,
       CAST(round(CAST(coalesce(sum(total_tokens), 0) AS DECIMAL(38,4)) * 0.0001, 4) AS DOUBLE)
         AS est_cost_usd
FROM gateway_payload GROUP BY 1
"""


def user_cost_estimate(spark: SparkSession, data_dir: str,
                       usd_per_token: float = ops.USD_PER_TOKEN) -> DataFrame:
    """Estimated gateway spend per caller."""
    return ops.user_cost_estimate(
        load(spark, data_dir, "gateway_payload", ["client_user_id", "status_code", "total_tokens"]),
        usd_per_token)


USER_COST_ESTIMATE_SQL = """
SELECT client_user_id, count(*) AS requests, count(*) FILTER (WHERE status_code <> 200) AS failed,
       CAST(coalesce(sum(total_tokens), 0) AS BIGINT) AS total_tokens,
       CAST(round(CAST(coalesce(sum(total_tokens), 0) AS DECIMAL(38,4)) * 0.0001, 4) AS DOUBLE)
         AS est_cost_usd
FROM gateway_payload GROUP BY 1 ORDER BY est_cost_usd DESC, client_user_id NULLS FIRST
"""


def budget_alerts(spark: SparkSession, data_dir: str,
                  usd_per_token: float = ops.USD_PER_TOKEN) -> DataFrame:
    """Month-to-date spend per team against budget, with the first day over it."""
    return ops.budget_alerts(
        load(spark, data_dir, "gateway_payload", ["usage_tags", "timestamp_ms", "total_tokens"]),
        load(spark, data_dir, "budgets"), "team", usd_per_token)


BUDGET_ALERTS_SQL = """
WITH d AS (
  SELECT NULLIF(usage_tags['team'], '') AS team, CAST(epoch_ms(timestamp_ms) AS DATE) AS day,
         sum(coalesce(CAST(total_tokens AS DECIMAL(38,4)) * 0.0001, 0)) AS spend
  FROM gateway_payload WHERE timestamp_ms IS NOT NULL GROUP BY 1, 2),
b AS (
  SELECT d.team, CAST(date_trunc('month', d.day) AS DATE) AS month, d.day, d.spend,
         budgets.monthly_usd,
         sum(d.spend) OVER (PARTITION BY d.team, date_trunc('month', d.day) ORDER BY d.day) AS mtd
  FROM d JOIN budgets ON d.team = budgets.team)
SELECT team, month, CAST(round(sum(spend), 4) AS DOUBLE) AS spend_usd,
       any_value(monthly_usd) AS budget_usd,
       min(CASE WHEN mtd > monthly_usd THEN day END) AS first_over_day
FROM b GROUP BY team, month
"""


def prompt_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag and redact requests holding personal data, secrets or blocked instructions."""
    return gov.guard_text(load(spark, data_dir, "gateway_payload", ["request_id", "request"]),
                          "request", "flag", key="request_id")


def _guard_sql_parts() -> tuple[str, str]:
    p = gov.GUARD_PATTERNS
    cats = ", ".join(f"CASE WHEN regexp_matches(request, '{p[n]}') THEN '{n}' END"
                     for n in sorted(p))
    redacted = "request"
    for n in gov.REDACTION_ORDER:
        redacted = f"regexp_replace({redacted}, '{p[n]}', '{gov.REDACTED}', 'g')"
    return cats, redacted


_CATS, _REDACTED = _guard_sql_parts()
PROMPT_GUARD_SQL = f"""
WITH g AS (SELECT request_id, list_filter([{_CATS}], lambda x: x IS NOT NULL) AS categories,
                  {_REDACTED} AS redacted
           FROM gateway_payload)
SELECT request_id, len(categories) > 0 AS flagged, categories, redacted FROM g
"""


def response_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag and redact logged gateway responses that give away personal data, secrets or blocked instructions."""
    return gov.guard_text(load(spark, data_dir, "gateway_payload", ["request_id", "response"]),
                          "response", "flag", key="request_id")


RESPONSE_GUARD_SQL = f"""
WITH p AS (SELECT request_id, response AS request FROM gateway_payload),
g AS (SELECT request_id, list_filter([{_CATS}], lambda x: x IS NOT NULL) AS categories,
             {_REDACTED} AS redacted
      FROM p)
SELECT request_id, len(categories) > 0 AS flagged, categories, redacted FROM g
"""


def answer_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pass, mask or withhold every model answer before release."""
    return gov.release_text(load(spark, data_dir, "model_answers", ["answer_id", "answer"]),
                            "answer", key="answer_id")


ANSWER_GUARD_SQL = f"""
WITH p AS (SELECT answer_id, answer AS request FROM model_answers),
g AS (SELECT answer_id, request, list_filter([{_CATS}], lambda x: x IS NOT NULL) AS categories,
             {_REDACTED} AS redacted
      FROM p),
a AS (SELECT *, CASE WHEN list_has_any(categories, ['password', 'blocked']) THEN 'withhold'
                     WHEN len(categories) > 0 THEN 'mask' ELSE 'pass' END AS action
      FROM g)
SELECT answer_id, categories, action,
       CASE action WHEN 'pass' THEN request WHEN 'mask' THEN redacted END AS released
FROM a
"""


def guard_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily guarded requests and callers per guard category."""
    return gov.guard_report(load(spark, data_dir, "gateway_payload",
                                 ["client_user_id", "timestamp_ms", "logged_ms", "request"]))


GUARD_REPORT_SQL = f"""
WITH g AS (
  SELECT CAST(epoch_ms(coalesce(timestamp_ms, logged_ms)) AS DATE) AS log_date, client_user_id,
         list_filter([{_CATS}], lambda x: x IS NOT NULL) AS categories
  FROM gateway_payload),
u AS (SELECT log_date, client_user_id, unnest(categories) AS category FROM g)
SELECT log_date, category, count(*) AS requests, count(DISTINCT client_user_id) AS users
FROM u GROUP BY 1, 2
"""
