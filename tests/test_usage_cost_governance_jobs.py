"""Usage, cost and governance jobs against their reference SQL."""

from __future__ import annotations

import math

import pytest

from voltaic.plans import cost, governance, usage

from oracle import assert_same, duckdb_for

CASES = [
    (usage.usage_enriched, usage.USAGE_ENRICHED_SQL),
    (usage.daily_usage, usage.DAILY_USAGE_SQL),
    (usage.user_usage, usage.USER_USAGE_SQL),
    (usage.hourly_usage, usage.HOURLY_USAGE_SQL),
    (usage.status_counts, usage.STATUS_COUNTS_SQL),
    (usage.status_share, usage.STATUS_SHARE_SQL),
    (usage.rate_limit_audit, usage.RATE_LIMIT_AUDIT_SQL),
    (usage.user_rejection_rate, usage.USER_REJECTION_RATE_SQL),
    (usage.usage_by_minute, usage.USAGE_BY_MINUTE_SQL),
    (usage.user_requests, usage.USER_REQUESTS_SQL),
    (usage.chargeback_by_tag, usage.CHARGEBACK_BY_TAG_SQL),
    (usage.user_cost_estimate, usage.USER_COST_ESTIMATE_SQL),
    (usage.budget_alerts, usage.BUDGET_ALERTS_SQL),
    (usage.prompt_guard, usage.PROMPT_GUARD_SQL),
    (usage.response_guard, usage.RESPONSE_GUARD_SQL),
    (usage.answer_guard, usage.ANSWER_GUARD_SQL),
    (usage.guard_report, usage.GUARD_REPORT_SQL),
    (cost.total_cost, cost.TOTAL_COST_SQL),
    (cost.cost_by_provider, cost.COST_BY_PROVIDER_SQL),
    (cost.cost_by_task, cost.COST_BY_TASK_SQL),
    (cost.daily_cost, cost.DAILY_COST_SQL),
    (cost.cost_by_strategy, cost.COST_BY_STRATEGY_SQL),
    (cost.routing_strategy_by_task, cost.ROUTING_STRATEGY_BY_TASK_SQL),
    (cost.latest_costs, cost.LATEST_COSTS_SQL),
    (cost.ledger_price_audit, cost.LEDGER_PRICE_AUDIT_SQL),
    (cost.unified_costs, cost.UNIFIED_COSTS_SQL),
    (cost.ledger_schema_check, cost.LEDGER_SCHEMA_CHECK_SQL),
    (cost.cost_ledger_import, cost.COST_LEDGER_IMPORT_SQL),
    (cost.assemble_responses, cost.ASSEMBLE_RESPONSES_SQL),
    (cost.price_calls, cost.PRICE_CALLS_SQL),
    (cost.route_tasks, cost.ROUTE_TASKS_SQL),
    (cost.provider_failover_report, cost.PROVIDER_FAILOVER_REPORT_SQL),
    (cost.cost_ledger_log_calls, cost.COST_LEDGER_LOG_CALLS_SQL),
    (governance.row_filter_view, governance.ROW_FILTER_VIEW_SQL),
    (governance.column_mask_view, governance.COLUMN_MASK_VIEW_SQL),
    (governance.governed_view, governance.GOVERNED_VIEW_SQL),
    (governance.tag_masked_view, governance.TAG_MASKED_VIEW_SQL),
    (governance.location_counts, governance.LOCATION_COUNTS_SQL),
    (governance.governed_battery_by_location, governance.GOVERNED_BATTERY_BY_LOCATION_SQL),
    (governance.expectation_report, governance.EXPECTATION_REPORT_SQL),
    (governance.column_profile, governance.COLUMN_PROFILE_SQL),
    (governance.row_counts, governance.ROW_COUNTS_SQL),
    (governance.vehicle_logs_load, governance.VEHICLE_LOGS_LOAD_SQL),
]


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), duckdb_for(data_dir), sql)


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_latency_percentiles_within_one_percent_of_rank(spark, request, which):
    data_dir = request.getfixturevalue(which)
    con = duckdb_for(data_dir)
    got = {r["model"]: r for r in usage.latency_percentiles_by_model(spark, data_dir).collect()}
    models = con.execute("SELECT model, list(latency_ms ORDER BY latency_ms) FILTER "
                         "(WHERE latency_ms IS NOT NULL), count(*) FROM gateway_usage "
                         "GROUP BY model").fetchall()
    assert set(got) == {m for m, _, _ in models}
    for model, values, n_all in models:
        row = got[model]
        assert row["requests"] == n_all
        n = len(values)
        for q, col in [(0.5, "p50_latency_ms"), (0.95, "p95_latency_ms"), (0.99, "p99_latency_ms")]:
            want_rank = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == row[col]]
            assert ranks, f"{col} {row[col]} is not a value of {model}"
            assert min(abs(r - want_rank) for r in ranks) <= max(1, 0.01 * n)


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_daily_active_users_within_five_percent(spark, request, which):
    data_dir = request.getfixturevalue(which)
    con = duckdb_for(data_dir)
    exact = {d: (r, u) for d, r, u in con.execute(
        "SELECT date, count(*), count(DISTINCT user_name) FROM gateway_usage GROUP BY 1").fetchall()}
    got = usage.daily_active_users_approx(spark, data_dir).collect()
    assert len(got) == len(exact)
    for row in got:
        requests, users = exact[row["date"]]
        assert row["requests"] == requests
        assert abs(row["active_users"] - users) <= 0.05 * users
