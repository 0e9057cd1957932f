"""Operators on small hand-built rows, including the odd cases each rule must handle.

All names, ids, prompts and replies below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from voltaic.operators import answers, cost, fleet, governance as gov, quality, usage
from voltaic.sources import ledger as ledger_io

T0 = dt.datetime(2025, 1, 31, 23, 59, 59, 999999)
TELEMETRY_SCHEMA = ("log_id string, vehicle_id string, location string, battery_pct double, "
                    "speed_kmh int, temperature_c double, timestamp timestamp, received_at timestamp")


def telemetry(spark, rows):
    return spark.createDataFrame(rows, TELEMETRY_SCHEMA)


def reading(log_id, battery, location="東京", vehicle="V-00000001", ts=T0, received=None):
    return (log_id, vehicle, location, battery, 50, 20.0, ts, received or ts)


def test_valid_battery_keeps_only_the_closed_range(spark):
    df = telemetry(spark, [reading(f"L{i}", b) for i, b in enumerate([-0.1, 0.0, 100.0, 100.1, None])])
    kept = quality.expect_or_drop(df, quality.telemetry_rules())
    assert sorted(r["battery_pct"] for r in kept.collect()) == [0.0, 100.0]
    report = quality.expectation_report(df, quality.telemetry_rules()).collect()[0]
    assert (report["passed"], report["failed"], report["failed_pct"]) == (2, 3, 60.0)


def test_low_battery_threshold_is_inclusive_only_when_asked(spark):
    df = telemetry(spark, [reading("A", 30.0), reading("B", 29.9), reading("C", None),
                           reading("D", -5.0)])
    assert {r["log_id"] for r in fleet.low_battery(df, 30, True).collect()} == {"A", "B", "D"}
    assert {r["log_id"] for r in fleet.low_battery(df, 30, False).collect()} == {"B", "D"}


def test_row_filter_and_mask_for_admins_and_others(spark):
    df = telemetry(spark, [reading("A", 50.0), reading("B", 50.0, location=None),
                           reading("C", 50.0, location="東京 "), reading("D", 50.0, vehicle=None)])
    admin = gov.principal("a", ["admins"])
    other = gov.principal("o")
    assert gov.governed(df, admin).count() == 4
    seen = gov.governed(df, other).collect()
    assert {r["log_id"] for r in seen} == {"A", "D"}
    assert {r["vehicle_id"] for r in seen} == {gov.VEHICLE_ID_MASK}
    masked_only = gov.governed(df, other, policies=("mask",)).collect()
    assert len(masked_only) == 4 and {r["vehicle_id"] for r in masked_only} == {"VH-***"}


def test_tag_mask_keeps_tags_and_rejects_missing_columns(spark):
    df = telemetry(spark, [reading("A", 50.0)])
    out = gov.mask_by_tag(df, gov.principal("o"))
    row = out.collect()[0]
    assert row["vehicle_id"] == row["location"] == "***" and row["log_id"] == "A"
    assert "pii" in out.schema["vehicle_id"].metadata["tags"]
    assert "sensitivity" in out.schema["log_id"].metadata["table_tags"]
    reader = gov.mask_by_tag(df, gov.principal("r", ["pii_readers"])).collect()[0]
    assert reader["vehicle_id"] == "V-00000001"
    bad = gov.Tags(table={}, columns={"vin": {"pii": "id"}})
    with pytest.raises(ValueError, match="vin"):
        gov.mask_by_tag(df, gov.principal("o"), bad)


def test_month_boundary(spark):
    df = telemetry(spark, [reading("A", 1.0, ts=T0), reading("B", 1.0, ts=T0 + dt.timedelta(microseconds=1))])
    months = {r["month"]: r["readings"] for r in fleet.readings_by_month(df).collect()}
    assert months == {dt.date(2025, 1, 1): 1, dt.date(2025, 2, 1): 1}


TRIP_SCHEMA = ("trip_id bigint, vehicle_id string, trip_date date, distance_km decimal(5,1), "
               "energy_kwh decimal(4,1), avg_speed_kmh decimal(4,1), battery_temp_c decimal(3,1), "
               "regen_kwh decimal(3,1)")


def test_efficiency_is_null_for_zero_distance(spark):
    trips = spark.createDataFrame([(1, "V", dt.date(2025, 1, 1), Decimal("0.0"), Decimal("5.0"),
                                    Decimal("30.0"), Decimal("25.0"), Decimal("1.0"))], TRIP_SCHEMA)
    row = fleet.with_efficiency(trips).collect()[0]
    assert row["kwh_per_km"] is None and row["wh_per_km"] is None


def test_vehicle_status_range(spark):
    fleet_df = spark.createDataFrame([("V", "EV", 80.0)], "vehicle_id string, model string, battery_kwh double")
    tele = telemetry(spark, [reading("L1", 40.0, vehicle="V", ts=T0),
                             reading("L2", 50.0, vehicle="V", ts=T0 + dt.timedelta(hours=1)),
                             reading("L3", 120.0, vehicle="V", ts=T0 + dt.timedelta(hours=2))])
    trips = spark.createDataFrame([(1, "V", dt.date(2025, 1, 1), Decimal("100.0"), Decimal("20.0"),
                                    Decimal("30.0"), Decimal("46.1"), Decimal("1.0"))], TRIP_SCHEMA)
    row = fleet.vehicle_status(fleet_df, tele, trips).collect()[0]
    assert (row["battery_pct"], row["efficiency_kwh_per_km"], row["range_km"]) == (50.0, 0.2, 200.0)


def test_price_calls_first_price_unlisted_and_missing_models(spark):
    prices = spark.createDataFrame(
        [("p1", "m", Decimal("1.0"), Decimal("2.0"), 2, True),
         ("p0", "m", Decimal("0.5"), Decimal("1.0"), 1, False)],
        "provider string, model string, cost_per_1k_in decimal(12,6), "
        "cost_per_1k_out decimal(12,6), priority int, available boolean")
    calls = spark.createDataFrame([(1, "m", 1000, 1000), (2, "other", 10, 10), (3, None, 10, 10),
                                   (4, "", 10, 10)],
                                  "request_id bigint, model string, input_tokens bigint, output_tokens bigint")
    got = {r["request_id"]: r for r in cost.price_calls(calls, prices).collect()}
    assert (got[1]["provider"], got[1]["cost_usd"], got[1]["priced"]) == ("p0", 1.5, True)
    assert (got[2]["provider"], got[2]["cost_usd"], got[2]["priced"]) == ("other", 0.0, False)
    assert got[3]["provider"] == got[4]["provider"] == "unknown"


def test_strategy_of_null_empty_and_prefixed_tasks(spark):
    text = spark.createDataFrame(
        [("2025-01-01T00:00:00", None, "p", "m", "1", "1", "1.000000"),
         ("2025-01-01T00:00:00", "", "p", "m", "1", "1", "2.000000"),
         ("2025-01-01T00:00:00", "costfirst:report", "p", "m", "1", "1", "4.000000")],
        ledger_io.LEDGER_TEXT_SCHEMA)
    got = {r["routing_strategy"]: (r["total_cost"], r["requests"])
           for r in cost.cost_by_strategy(text).collect()}
    assert got == {"default": (3.0, 2), "cost-first": (4.0, 1)}


def test_empty_ledger_total(spark):
    empty = spark.createDataFrame([], ledger_io.LEDGER_TEXT_SCHEMA)
    row = cost.total_cost(empty).collect()[0]
    assert row["total_cost_usd"] is None and row["total_requests"] == 0


def test_ledger_casts_never_fail(spark):
    text = spark.createDataFrame(
        [("2025-01-01T00:00:00.5", "t", "p", "m", "12", "-3", "0.1234567"),
         ("2025-01-01 00:00:00", "t", "p", "m", "1.5", "x", "1e-3"),
         ("2025-02-30T00:00:00", "t", "p", "m", "9" * 30, "", "-0.5")],
        ledger_io.LEDGER_TEXT_SCHEMA)
    typed = ledger_io.typed_ledger(text).collect()
    assert typed[0]["ts"] == dt.datetime(2025, 1, 1, 0, 0, 0, 500000)
    assert typed[0]["in_tok"] == 12 and typed[0]["out_tok"] == -3 and typed[0]["cost_usd"] is None
    assert typed[1]["ts"] is None and typed[1]["in_tok"] is None and typed[1]["cost_usd"] is None
    assert typed[2]["ts"] is None and typed[2]["in_tok"] is None
    assert typed[2]["cost_usd"] == Decimal("-0.500000")
    failed = {r["column_name"]: r["failed_casts"] for r in ledger_io.failed_casts(text).collect()}
    assert failed == {"ts": 2, "task": 0, "provider": 0, "model": 0, "in_tok": 2, "out_tok": 2,
                      "cost_usd": 2}


def test_response_tokens_are_last_values_not_sums(spark):
    chunks = spark.createDataFrame(
        [(1, 2, "t", "c", None, None, 0), (1, 0, "t", "a", "m1", 3, 5), (1, 1, "t", "b", "", 0, 9),
         (2, 0, None, None, None, None, None)],
        "request_id bigint, seq bigint, task string, content string, model string, "
        "input_tokens bigint, output_tokens bigint").withColumn("received_at", F.current_timestamp())
    got = {r["request_id"]: r for r in cost.assemble_responses(chunks).collect()}
    assert (got[1]["text"], got[1]["model"], got[1]["input_tokens"], got[1]["output_tokens"]) == \
        ("abc", "m1", 3, 9)
    assert (got[2]["text"], got[2]["model"], got[2]["output_tokens"], got[2]["chunks"]) == \
        ("", None, 0, 1)


def test_rate_limit_flags_only_calls_beyond_the_quota(spark):
    base = dt.datetime(2025, 1, 1, 12, 0, 0)
    rows = [(i, (base + dt.timedelta(seconds=i % 60)).strftime("%Y-%m-%d %H:%M:%S"), "u")
            for i in range(101)]
    rows.append((500, "not a time", "u"))
    df = spark.createDataFrame(rows, "request_id bigint, request_time string, user_name string")
    flagged = usage.rate_limit_audit(df).collect()
    assert [(r["request_id"], r["call_number"]) for r in flagged] == [(59, 101)]


def test_unified_costs_sort_as_timestamps(spark):
    ledger = spark.createDataFrame([("2025-01-02T00:00:00", "p", "1.5")],
                                   "ts string, provider string, cost_usd string")
    payload = spark.createDataFrame([(10, int(dt.datetime(2025, 1, 2, 12, tzinfo=dt.timezone.utc)
                                              .timestamp() * 1000) + 999)],
                                    "total_tokens bigint, timestamp_ms bigint")
    got = cost.unified_costs(ledger, payload).collect()
    assert [r["source"] for r in got] == ["gateway", "external"]
    assert got[0]["ts"] == dt.datetime(2025, 1, 2, 12, 0, 0)


def test_route_labels_and_sql_gate(spark):
    questions = spark.createDataFrame([(1,), (2,), (3,), (4,)], "question_id bigint")
    replies = spark.createDataFrame(
        [(1, 1, "classify", " data\n", None), (2, 2, "classify", "NOT DATA", None),
         (3, 3, "classify", "GENERAL", None), (4, 4, "classify", "DATA", "timeout"),
         (5, 1, "draft_sql", "```sql\nselect 1\n```\nthat is all", None),
         (6, 2, "draft_sql", "```select 1```", None),
         (7, 3, "draft_sql", "WITH t AS (SELECT 1) SELECT * FROM t", None),
         (8, 4, "draft_sql", "Here: SELECT 1", None)],
        "reply_id bigint, question_id bigint, purpose string, reply string, error string"
    ).withColumn("latency_ms", F.lit(10).cast("bigint")).withColumn("scorer", F.lit(None).cast("string"))
    routes = {r["question_id"]: r["route"] for r in answers.classify_and_route(questions, replies).collect()}
    assert routes == {1: "data", 2: "data", 3: "general", 4: "general"}
    assert not {r["route"] for r in answers.classify_and_route(questions, replies, False).collect()} - {"general"}
    sql = {r["question_id"]: r["sql"] for r in answers.extract_sql(replies).collect()}
    assert sql == {1: "select 1", 2: None, 3: None, 4: None}


def test_usage_by_minute_reports_missing_columns(spark, caplog):
    df = spark.createDataFrame([(1,)], "status_code int")
    out = usage.usage_by_minute(df)
    assert out.count() == 0 and out.columns == ["time_bucket", "status_code", "request_count",
                                                 "total_tokens"]
    assert "timestamp_ms" in caplog.text and "total_tokens" in caplog.text


def test_ledger_csv_round_trip_writes_header_once(spark, scratch):
    lines = spark.createDataFrame(
        [("2025-01-01T00:00:00", "", "p", "m", "1", "2", "0.000100"),
         ("2025-01-01T00:00:01.5", "costfirst:report", "unknown", "", "0", "0", "0.000000")],
        ledger_io.LEDGER_TEXT_SCHEMA)
    path = f"{scratch}/ledger"

    def header_lines():
        return spark.read.text(path).filter(F.col("value").startswith("ts,task,")).count()

    assert ledger_io.append_ledger_lines(lines, path) is True
    headers_after_first = header_lines()
    assert ledger_io.append_ledger_lines(lines, path) is False
    assert headers_after_first >= 1 and header_lines() == headers_after_first
    back = ledger_io.read_ledger_csv(spark, path)
    assert sorted(tuple(r) for r in back.collect()) == sorted([tuple(r) for r in lines.collect()] * 2)


def test_import_ledger_creates_once(spark, scratch):
    text = spark.createDataFrame([("2025-01-01T00:00:00", "t", "p", "m", "1", "2", "0.5")],
                                 ledger_io.LEDGER_TEXT_SCHEMA)
    target = f"{scratch}/typed"
    _, _, created = ledger_io.import_ledger(spark, text, target)
    more = text.unionByName(text)
    table, _, again = ledger_io.import_ledger(spark, more, target)
    assert created and not again and table.count() == 1
    table, _, replaced = ledger_io.import_ledger(spark, more, target, overwrite=True)
    assert replaced and table.count() == 2


def test_profile_with_comments_and_tags_and_row_count(spark):
    df = telemetry(spark, [reading("A", 10.0), reading("A", 10.0), reading("B", None, location=None)])
    got = {r["column_name"]: r for r in quality.profile(
        df, comments={"battery_pct": "State of charge, percent"},
        tags=gov.DEFAULT_TELEMETRY_TAGS.columns).collect()}
    assert got["battery_pct"]["comment"] == "State of charge, percent"
    assert (got["battery_pct"]["null_count"], got["battery_pct"]["distinct_count"]) == (1, 1)
    assert (got["log_id"]["distinct_count"], got["log_id"]["tags"]) == (2, None)
    assert got["location"]["tags"] == "pii=address" and got["location"]["min_value"] == "東京"
    assert [r["position"] for r in sorted(got.values(), key=lambda r: r["position"])] == list(range(1, 9))
    assert quality.row_count(df).collect()[0]["cnt"] == 3


def test_user_slug(spark):
    from voltaic.functions.columns import user_slug

    # Addresses made up for the test.
    df = spark.createDataFrame([("taro.yamada-x@ops.example",), ("averyveryverylongname.person@x.example",),
                                ("nobody",)], "email string")
    assert [r[0] for r in df.select(user_slug("email")).collect()] == \
        ["taro_yamada_x", "averyveryverylongnam", "nobody"]


def test_remainder_counts(spark):
    got = {r["remainder"]: r["count"] for r in fleet.remainder_counts(spark).collect()}
    assert got[0] == 142_858 and all(got[k] == 142_857 for k in range(1, 7))
