"""Physical plans: pushed filters, pruned scans, bounded broadcasts, no stray Python."""

from __future__ import annotations

import contextlib
import io

import pytest

from voltaic.plans import answers, cost, fleet, governance, usage


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_row_filter_and_silver_rule_reach_the_scan(spark, sf_small):
    text = plan_of(governance.governed_battery_by_location(spark, sf_small))
    assert "EqualTo(location,東京)" in text
    assert "GreaterThanOrEqual(battery_pct,0.0)" in text and "LessThanOrEqual(battery_pct,100.0)" in text


def test_scans_read_only_needed_columns(spark, sf_small):
    text = plan_of(fleet.speed_by_hour(spark, sf_small))
    assert "ReadSchema: struct<speed_kmh:int,timestamp:timestamp>" in text


def test_price_lookup_is_broadcast_by_the_bounded_hint(spark, sf_small):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert "BroadcastHashJoin" in plan_of(cost.price_calls(spark, sf_small))
        assert "BroadcastHashJoin" in plan_of(usage.budget_alerts(spark, sf_small))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


PYTHON_STAGES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                 "PythonUDF")


@pytest.mark.parametrize("job", [
    fleet.vehicle_status_report, fleet.daily_fleet_kpis, fleet.efficiency_by_model,
    usage.rate_limit_audit, usage.prompt_guard, usage.budget_alerts, cost.price_calls,
    cost.route_tasks, cost.ledger_price_audit, governance.column_profile, answers.rows_to_context,
    answers.resolve_answers, answers.answer_evaluation, answers.frequent_questions,
], ids=lambda j: j.__name__)
def test_no_python_outside_model_calls(spark, sf_small, job):
    text = plan_of(job(spark, sf_small))
    assert not [s for s in PYTHON_STAGES if s in text]


def test_model_calls_are_arrow_batched(spark, sf_tiny):
    assert "MapInPandas" in plan_of(answers.generate_answers(spark, sf_tiny))
