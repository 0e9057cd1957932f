"""Cost jobs: the routed-call ledger, response pricing and provider routing."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from voltaic.operators import cost as ops
from voltaic.operators import quality
from voltaic.plans.common import folder_key, load
from voltaic.session import new_run_path, work_path
from voltaic.sources import ledger as ledger_io

log = logging.getLogger(__name__)

# DuckDB typed view of the text ledger, mirroring ``typed_ledger``.
TYPED_LEDGER_CTE = rf"""typed AS (
  SELECT CASE WHEN regexp_full_match(ts, '{ledger_io.TS_SHAPE[1:-2]}')
              THEN TRY_CAST(ts AS TIMESTAMP) END AS ts,
         task, provider, model,
         CASE WHEN regexp_full_match(in_tok, '{ledger_io.INT_SHAPE[1:-2]}')
              THEN TRY_CAST(in_tok AS BIGINT) END AS in_tok,
         CASE WHEN regexp_full_match(out_tok, '{ledger_io.INT_SHAPE[1:-2]}')
              THEN TRY_CAST(out_tok AS BIGINT) END AS out_tok,
         CASE WHEN regexp_full_match(cost_usd, '{ledger_io.DECIMAL_SHAPE[1:-2]}')
              THEN TRY_CAST(cost_usd AS DECIMAL(18,6)) END AS cost_usd
  FROM cost_ledger)"""


# ------------------------------------------------------------ ledger reports

def total_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total routed-call cost and logged calls."""
    return ops.total_cost(load(spark, data_dir, "cost_ledger"))


TOTAL_COST_SQL = f"""
WITH {TYPED_LEDGER_CTE}
SELECT CAST(round(sum(cost_usd), 4) AS DOUBLE) AS total_cost_usd, count(*) AS total_requests
FROM typed
"""


def cost_by_provider(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cost and token totals per provider, most expensive first."""
    return ops.cost_by_provider(load(spark, data_dir, "cost_ledger"))


COST_BY_PROVIDER_SQL = f"""
WITH {TYPED_LEDGER_CTE}
SELECT provider, CAST(round(sum(cost_usd), 4) AS DOUBLE) AS total_cost,
       CAST(sum(in_tok) AS BIGINT) AS total_input_tokens,
       CAST(sum(out_tok) AS BIGINT) AS total_output_tokens
FROM typed GROUP BY provider ORDER BY total_cost DESC, provider
"""


def cost_by_task(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cost per task and provider, most expensive first."""
    return ops.cost_by_task(load(spark, data_dir, "cost_ledger"))


COST_BY_TASK_SQL = f"""
WITH {TYPED_LEDGER_CTE}
SELECT task, provider, CAST(round(sum(cost_usd), 6) AS DOUBLE) AS cost
FROM typed GROUP BY task, provider
ORDER BY cost DESC, task ASC NULLS FIRST, provider ASC NULLS FIRST
"""


def daily_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cost and calls per UTC day."""
    return ops.daily_cost(load(spark, data_dir, "cost_ledger"))


DAILY_COST_SQL = f"""
WITH {TYPED_LEDGER_CTE}
SELECT CAST(ts AS DATE) AS date, CAST(round(sum(cost_usd), 6) AS DOUBLE) AS daily_cost,
       count(*) AS requests
FROM typed GROUP BY 1 ORDER BY 1 NULLS FIRST
"""


def cost_by_strategy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cost and calls of the default and the cost-first routing strategy."""
    return ops.cost_by_strategy(load(spark, data_dir, "cost_ledger"))


_STRATEGY = "CASE WHEN starts_with(task, 'costfirst:') THEN 'cost-first' ELSE 'default' END"
COST_BY_STRATEGY_SQL = f"""
WITH {TYPED_LEDGER_CTE}
SELECT {_STRATEGY} AS routing_strategy, CAST(round(sum(cost_usd), 6) AS DOUBLE) AS total_cost,
       count(*) AS requests
FROM typed GROUP BY 1
"""


def routing_strategy_by_task(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per task type, cost per call under each routing strategy."""
    return ops.routing_strategy_by_task(load(spark, data_dir, "cost_ledger"))


ROUTING_STRATEGY_BY_TASK_SQL = f"""
WITH {TYPED_LEDGER_CTE}
SELECT CASE WHEN starts_with(task, 'costfirst:') THEN substr(task, 11) ELSE task END AS task_type,
       {_STRATEGY} AS strategy, count(*) AS requests,
       CAST(round(sum(cost_usd), 6) AS DOUBLE) AS total_cost,
       CAST(round(CAST(sum(cost_usd) AS DECIMAL(38,12)) / count(*), 6) AS DOUBLE) AS avg_cost,
       avg(CAST(out_tok AS DOUBLE)) AS avg_output_tokens
FROM typed GROUP BY 1, 2
"""


def latest_costs(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The newest ``n`` ledger lines, typed."""
    return ops.latest_costs(load(spark, data_dir, "cost_ledger"), n)


LATEST_COSTS_SQL = f"""
WITH {TYPED_LEDGER_CTE}
SELECT * FROM typed
ORDER BY ts DESC NULLS LAST, provider NULLS FIRST, model NULLS FIRST, task NULLS FIRST,
         in_tok NULLS FIRST, out_tok NULLS FIRST, cost_usd NULLS FIRST
LIMIT 20
"""


_BEST_PRICE_CTE = """best AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY model ORDER BY priority, provider) AS rn
                 FROM price_list) WHERE rn = 1)"""


def ledger_price_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines whose logged cost disagrees with the price list, per model and provider."""
    return ops.ledger_price_audit(load(spark, data_dir, "cost_ledger"),
                                  load(spark, data_dir, "price_list"))


LEDGER_PRICE_AUDIT_SQL = f"""
WITH {TYPED_LEDGER_CTE}, {_BEST_PRICE_CTE},
r AS (
  SELECT t.model, t.provider, t.cost_usd, b.model IS NOT NULL AS priced,
         CASE WHEN b.model IS NULL THEN 0
              ELSE (t.in_tok * b.cost_per_1k_in + t.out_tok * b.cost_per_1k_out) * 0.001 END
           AS repriced
  FROM typed t LEFT JOIN best b ON t.model = b.model)
SELECT model, provider, count(*) AS lines, count(*) FILTER (WHERE priced) AS priced_lines,
       count(*) FILTER (WHERE abs(cost_usd - round(repriced, 6)) > 0.000001) AS mismatched_lines,
       CAST(sum(cost_usd) AS DOUBLE) AS logged_cost, CAST(sum(repriced) AS DOUBLE) AS repriced_cost
FROM r GROUP BY 1, 2
"""


def unified_costs(spark: SparkSession, data_dir: str,
                  usd_per_token: float = ops.USD_PER_TOKEN) -> DataFrame:
    """External routed-call costs and estimated gateway costs, newest first."""
    return ops.unified_costs(load(spark, data_dir, "cost_ledger", ["ts", "provider", "cost_usd"]),
                             load(spark, data_dir, "gateway_payload",
                                  ["total_tokens", "timestamp_ms"]), usd_per_token)


UNIFIED_COSTS_SQL = rf"""
SELECT 'external' AS source, provider, TRY_CAST(cost_usd AS DOUBLE) AS cost,
       CASE WHEN regexp_full_match(ts, '{ledger_io.TS_SHAPE[1:-2]}')
            THEN TRY_CAST(ts AS TIMESTAMP) END AS ts
FROM cost_ledger
UNION ALL
SELECT 'gateway', 'gateway', CAST(total_tokens * 0.0001 AS DOUBLE),
       date_trunc('second', epoch_ms(timestamp_ms))
FROM gateway_payload
ORDER BY ts DESC NULLS LAST, source, provider NULLS FIRST, cost NULLS FIRST
"""


def ledger_schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ledger column: present, failed casts, nulls where a value is required."""
    return quality.validate_schema(load(spark, data_dir, "cost_ledger"), ledger_io.LEDGER_TARGET)


def _schema_check_sql() -> str:
    parts = []
    for i, (name, typ, shape, required) in enumerate(ledger_io.LEDGER_TARGET):
        duck_type = {"timestamp": "TIMESTAMP", "string": "VARCHAR", "bigint": "BIGINT"}.get(
            typ, "DECIMAL(18,6)")
        bad = f"TRY_CAST({name} AS {duck_type}) IS NULL"
        if shape:
            bad = f"(NOT regexp_full_match({name}, '{shape[1:-2]}') OR {bad})"
        nulls = f"count(*) FILTER (WHERE {name} IS NULL)" if required else "CAST(0 AS BIGINT)"
        parts.append(
            f"SELECT {i + 1} AS position, '{name}' AS column_name, '{typ}' AS target_type, "
            f"true AS present, count(*) FILTER (WHERE {name} IS NOT NULL AND {bad}) "
            f"AS failed_casts, {nulls} AS nulls_in_required FROM cost_ledger")
    return "\nUNION ALL\n".join(parts)


LEDGER_SCHEMA_CHECK_SQL = _schema_check_sql()


def cost_ledger_import(spark: SparkSession, data_dir: str, target: str | None = None,
                       overwrite: bool = False) -> DataFrame:
    """Create the typed cost table from the text ledger unless it already exists."""
    target = target or work_path(spark, "tables", folder_key(data_dir), "cost_ledger_typed")
    table, failed, created = ledger_io.import_ledger(spark, load(spark, data_dir, "cost_ledger"),
                                                     target, overwrite)
    if created:
        counts = {r["column_name"]: r["failed_casts"] for r in failed.collect()}
        log.info("created %s; failed casts per column: %s", target, counts)
    else:
        log.info("%s exists; left unchanged", target)
    return table


COST_LEDGER_IMPORT_SQL = f"WITH {TYPED_LEDGER_CTE} SELECT * FROM typed"


# ------------------------------------------------------- responses and calls

def assemble_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """One record per streamed response: text, model and final token counts."""
    return ops.assemble_responses(load(spark, data_dir, "response_chunks"))


_FILLED = "{c} IS NOT NULL AND {c} <> {empty}"
ASSEMBLE_RESPONSES_SQL = f"""
SELECT request_id, max(task) AS task,
       coalesce(string_agg(content, '' ORDER BY seq)
                  FILTER (WHERE {_FILLED.format(c='content', empty="''")}), '') AS text,
       arg_max(model, seq) FILTER (WHERE {_FILLED.format(c='model', empty="''")}) AS model,
       CAST(coalesce(arg_max(input_tokens, seq)
                       FILTER (WHERE {_FILLED.format(c='input_tokens', empty='0')}), 0) AS BIGINT)
         AS input_tokens,
       CAST(coalesce(arg_max(output_tokens, seq)
                       FILTER (WHERE {_FILLED.format(c='output_tokens', empty='0')}), 0) AS BIGINT)
         AS output_tokens,
       count(*) AS chunks
FROM response_chunks GROUP BY request_id
"""


def price_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each assembled call priced from the price list, unlisted models flagged."""
    calls = ops.assemble_responses(load(spark, data_dir, "response_chunks"))
    return ops.price_calls(calls, load(spark, data_dir, "price_list"))


PRICE_CALLS_SQL = f"""
WITH calls AS ({ASSEMBLE_RESPONSES_SQL}), {_BEST_PRICE_CTE}
SELECT c.request_id, c.model, c.input_tokens, c.output_tokens,
       coalesce(b.provider, NULLIF(c.model, ''), 'unknown') AS provider,
       CAST(CASE WHEN b.model IS NULL THEN 0
                 ELSE (c.input_tokens * b.cost_per_1k_in + c.output_tokens * b.cost_per_1k_out)
                      * 0.001 END AS DOUBLE) AS cost_usd,
       b.model IS NOT NULL AS priced
FROM calls c LEFT JOIN best b ON c.model = b.model
"""


def route_tasks(spark: SparkSession, data_dir: str, primary: str = "prov_a",
                fallback: str = "prov_b", override: str | None = None) -> DataFrame:
    """A provider for every streamed request, from the routing table."""
    requests = ops.requests_from_chunks(load(spark, data_dir, "response_chunks",
                                             ["request_id", "task"]))
    return ops.route_tasks(requests, load(spark, data_dir, "task_routes"),
                           load(spark, data_dir, "price_list"), primary, fallback, override)


ROUTE_TASKS_SQL = """
WITH req AS (SELECT request_id, max(task) AS task FROM response_chunks GROUP BY 1),
k AS (SELECT request_id, task,
             CASE WHEN starts_with(task, 'costfirst:') THEN 'costfirst' ELSE 'default' END
               AS route_set,
             CASE WHEN starts_with(task, 'costfirst:') THEN substr(task, 11) ELSE task END
               AS task_type
      FROM req),
avail AS (SELECT DISTINCT provider FROM price_list WHERE available),
lst AS (SELECT route_set, task, unnest(providers) AS provider,
               generate_subscripts(providers, 1) AS pos FROM task_routes),
pick AS (SELECT route_set, task, arg_min(provider, pos) AS route_provider FROM lst
         WHERE provider IN (SELECT provider FROM avail) GROUP BY 1, 2),
prim AS (SELECT count(*) > 0 AS ok FROM avail WHERE provider = 'prov_a')
SELECT k.request_id, k.task, k.route_set,
       CASE WHEN p.route_provider IS NOT NULL THEN p.route_provider
            WHEN (SELECT ok FROM prim) THEN 'prov_a' ELSE 'prov_b' END AS provider,
       CASE WHEN p.route_provider IS NOT NULL THEN 'route'
            WHEN (SELECT ok FROM prim) THEN 'primary' ELSE 'fallback' END AS reason
FROM k LEFT JOIN pick p ON k.route_set = p.route_set AND k.task_type = p.task
"""


def provider_failover_report(spark: SparkSession, data_dir: str, primary: str = "prov_a",
                             fallback: str = "prov_b") -> DataFrame:
    """Per day, route set and task: requests routed as listed or falling back."""
    return ops.failover_report(load(spark, data_dir, "response_chunks",
                                    ["request_id", "task", "received_at"]),
                               load(spark, data_dir, "task_routes"),
                               load(spark, data_dir, "price_list"), primary, fallback)


PROVIDER_FAILOVER_REPORT_SQL = f"""
WITH r AS ({ROUTE_TASKS_SQL}),
d AS (SELECT request_id, CAST(min(received_at AT TIME ZONE 'UTC') AS DATE) AS day
      FROM response_chunks GROUP BY 1)
SELECT d.day, r.route_set, r.task, count(*) AS requests,
       count(*) FILTER (WHERE r.reason = 'route') AS routed,
       count(*) FILTER (WHERE r.reason = 'primary') AS to_primary,
       count(*) FILTER (WHERE r.reason = 'fallback') AS to_fallback
FROM r JOIN d ON r.request_id = d.request_id GROUP BY 1, 2, 3
"""


def cost_ledger_log_calls(spark: SparkSession, data_dir: str,
                          ledger_path: str | None = None) -> DataFrame:
    """Price streamed responses and append them to a CSV cost ledger.

    Returns this run's lines.  The default ledger lives below the shared
    folder, one per data folder, and grows by one batch of lines per run.
    """
    ledger_path = ledger_path or work_path(spark, "ledgers", folder_key(data_dir), "cost_ledger")
    lines = ops.ledger_lines(load(spark, data_dir, "response_chunks"),
                             load(spark, data_dir, "price_list"))
    # Persist the run's lines once, so the appended file and the returned
    # result are the same rows, whatever happens to later actions.
    run_dir = new_run_path(spark, "cost_ledger_lines")
    lines.write.parquet(run_dir)
    written = spark.read.parquet(run_dir)
    ledger_io.append_ledger_lines(written.drop("request_id"), ledger_path)
    return written


COST_LEDGER_LOG_CALLS_SQL = f"""
WITH calls AS ({ASSEMBLE_RESPONSES_SQL}),
last AS (SELECT request_id, max(received_at) AS last_at FROM response_chunks GROUP BY 1),
{_BEST_PRICE_CTE},
priced AS (
  SELECT c.request_id, c.task, c.model, c.input_tokens, c.output_tokens, l.last_at,
         coalesce(b.provider, NULLIF(c.model, ''), 'unknown') AS provider,
         CASE WHEN b.model IS NULL THEN 0
              ELSE (c.input_tokens * b.cost_per_1k_in + c.output_tokens * b.cost_per_1k_out)
                   * 0.001 END AS cost
  FROM calls c JOIN last l ON c.request_id = l.request_id LEFT JOIN best b ON c.model = b.model)
SELECT request_id,
       strftime(last_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S')
         || CASE WHEN epoch_us(last_at) % 1000000 <> 0
                 THEN '.' || lpad(CAST(epoch_us(last_at) % 1000000 AS VARCHAR), 6, '0')
                 ELSE '' END AS ts,
       coalesce(task, '') AS task, provider, coalesce(model, '') AS model,
       CAST(input_tokens AS VARCHAR) AS in_tok, CAST(output_tokens AS VARCHAR) AS out_tok,
       CAST(CAST(round(cost, 6) AS DECIMAL(18,6)) AS VARCHAR) AS cost_usd
FROM priced
"""


def routing_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cost of all logged calls under each routing table, per task."""
    return ops.routing_replay(load(spark, data_dir, "cost_ledger"), load(spark, data_dir, "task_routes"),
                              load(spark, data_dir, "price_list"))


ROUTING_REPLAY_SQL = f"""
WITH {TYPED_LEDGER_CTE},
logged AS (
  SELECT nullif(CASE WHEN starts_with(task, 'costfirst:') THEN substr(task, 11) ELSE task END, '') AS task_type,
         count(*) AS calls, CAST(sum(cost_usd) AS DOUBLE) AS logged_cost_usd, sum(in_tok) AS i, sum(out_tok) AS o
  FROM typed GROUP BY 1),
offers AS (
  SELECT provider, arg_min(model, (priority, model)) AS model, arg_min(cost_per_1k_in, (priority, model)) AS c_in,
         arg_min(cost_per_1k_out, (priority, model)) AS c_out
  FROM price_list WHERE available GROUP BY provider),
choices AS (
  SELECT route_set, task, arg_min(provider, pos) AS provider
  FROM (SELECT route_set, task, unnest(providers) AS provider, generate_subscripts(providers, 1) AS pos
        FROM task_routes)
  WHERE provider IN (SELECT provider FROM offers) GROUP BY route_set, task),
routed AS (
  SELECT l.*, s.route_set, coalesce(c.provider, CASE WHEN EXISTS (SELECT 1 FROM offers WHERE provider = 'prov_a')
                                                     THEN 'prov_a' ELSE 'prov_b' END) AS provider
  FROM logged l CROSS JOIN (SELECT DISTINCT route_set FROM task_routes) s
  LEFT JOIN choices c ON c.route_set = s.route_set AND c.task = l.task_type)
SELECT task_type, route_set, provider, model, calls, logged_cost_usd,
       CAST(i AS DOUBLE) / 1000 * CAST(c_in AS DOUBLE) + CAST(o AS DOUBLE) / 1000 * CAST(c_out AS DOUBLE)
         AS replayed_cost_usd
FROM routed LEFT JOIN offers USING (provider)
"""
