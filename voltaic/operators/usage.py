"""LLM gateway usage: the usage report log and the gateway request log.

All rollups are grouped aggregates with partial aggregation, so one heavy
user or a burst minute is combined map-side.  The status share window runs
over the handful of aggregated status rows, never over raw requests.
"""

from __future__ import annotations

from collections.abc import Sequence
import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltaic.functions.columns import flat_cost, millis_to_ts, parse_timestamp, pct
from voltaic.functions.lookup import bounded_broadcast
from voltaic.functions.ordering import numbered

log = logging.getLogger(__name__)

# Flat estimated price per token used by the usage dashboards (USD).
USD_PER_TOKEN = 0.0001
REQUEST_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def _est_cost(tokens, usd_per_token: float) -> F.Column:
    return F.round(flat_cost(tokens, usd_per_token), 4).cast("double")


# ------------------------------------------------------------ usage report

def enrich_usage(usage: DataFrame) -> DataFrame:
    """Typed request time plus date, hour and recomputed total tokens."""
    ts = parse_timestamp("request_time", REQUEST_TIME_FORMAT)
    return (usage.withColumn("request_time", ts)
            .select("request_id", "request_time",
                    F.to_date("request_time").alias("date"),
                    F.hour("request_time").alias("hour"),
                    "user_name", "model", "prompt_tokens", "completion_tokens",
                    (F.col("prompt_tokens") + F.col("completion_tokens")).alias("total_tokens"),
                    "status_code", "latency_ms"))


def daily_usage(usage: DataFrame, usd_per_token: float = USD_PER_TOKEN) -> DataFrame:
    """Per stored date: requests (429s included), tokens and flat-rate cost."""
    return (usage.groupBy("date")
            .agg(F.count(F.lit(1)).alias("requests"), F.sum("total_tokens").alias("total_tokens"))
            .withColumn("est_cost_usd", _est_cost(F.col("total_tokens"), usd_per_token))
            .orderBy("date"))


def user_usage(usage: DataFrame) -> DataFrame:
    """Per user as stored: requests, tokens and mean latency, heaviest first."""
    return (usage.groupBy("user_name")
            .agg(F.count(F.lit(1)).alias("request_count"),
                 F.sum("total_tokens").alias("total_tokens"),
                 F.round(F.avg("latency_ms"), 0).alias("avg_latency_ms"))
            .orderBy(F.col("total_tokens").desc(), F.col("user_name").asc()))


def hourly_usage(usage: DataFrame) -> DataFrame:
    """Per stored hour of day: requests and mean latency."""
    return (usage.groupBy("hour")
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.round(F.avg("latency_ms"), 0).alias("avg_latency_ms"))
            .orderBy("hour"))


def status_counts(usage: DataFrame) -> DataFrame:
    """Requests per status code, the code as text."""
    return (usage.groupBy(F.col("status_code").cast("string").alias("status_code"))
            .agg(F.count(F.lit(1)).alias("count")))


def status_share(usage: DataFrame) -> DataFrame:
    """Requests per status code and their share of all requests (1 place)."""
    per_status = usage.groupBy("status_code").agg(F.count(F.lit(1)).alias("count"))
    total = F.sum("count").over(Window.partitionBy())
    return (per_status.withColumn("pct", pct(F.col("count"), total, 1))
            .orderBy("status_code"))


def user_rejection_rate(usage: DataFrame, rejected_status: int = 429) -> DataFrame:
    """Per user: requests, rejections, their share (1 place) and rejected tokens."""
    rejected = F.col("status_code") == rejected_status
    return (usage.groupBy("user_name")
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.count_if(rejected).alias("rejected"),
                 F.coalesce(F.sum(F.when(rejected, F.col("total_tokens"))), F.lit(0))
                 .cast("bigint").alias("rejected_tokens"))
            .select("user_name", "requests", "rejected",
                    pct(F.col("rejected"), F.col("requests"), 1).alias("rejected_pct"),
                    "rejected_tokens")
            .orderBy(F.col("rejected").desc(), F.col("user_name").asc()))


def latency_percentiles(usage: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50/p95/p99 latency per model (rank error about 1/accuracy)."""
    q = F.percentile_approx("latency_ms", [0.5, 0.95, 0.99], accuracy)
    return (usage.groupBy("model")
            .agg(q.alias("q"), F.count(F.lit(1)).alias("requests"))
            .select("model",
                    F.col("q")[0].cast("bigint").alias("p50_latency_ms"),
                    F.col("q")[1].cast("bigint").alias("p95_latency_ms"),
                    F.col("q")[2].cast("bigint").alias("p99_latency_ms"),
                    "requests"))


def daily_active_users(usage: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Per stored date: exact requests and sketched distinct users.

    The DataSketches HLL sketch keeps exact coupon lists while a day has
    few users and switches to a fixed-size dense sketch (about 0.8% error
    at ``lg_config_k=14``) as the count grows, so memory per group stays
    bounded and the partial sketches merge map-side.
    """
    return (usage.groupBy("date")
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.hll_sketch_estimate(F.hll_sketch_agg("user_name", lg_config_k))
                 .alias("active_users")))


def rate_limit_audit(usage: DataFrame, calls: int = 100, period: str = "1 minute",
                     key: str = "user_name", piece_rows: int = 1_000_000) -> DataFrame:
    """Requests beyond ``calls`` per ``key`` in fixed, epoch-aligned windows.

    Only windows over the quota can hold flagged requests, so those are
    found first with a partial aggregate and only their rows are numbered.
    Numbering uses ``numbered``: rows are sliced by their exact request
    time (second precision), large slices are cut by request id, and each
    piece's offset comes from a small count table, so a burst window of
    any size is numbered exactly without one task sorting all of it.
    """
    ts = parse_timestamp("request_time", REQUEST_TIME_FORMAT)
    rows = (usage.select("request_id", key, ts.alias("ts"))
            .filter(F.col("ts").isNotNull())
            .withColumn("window_start", F.window("ts", period).start))
    hot_windows = (rows.groupBy(key, "window_start").agg(F.count(F.lit(1)).alias("n"))
                   .filter(F.col("n") > calls).select(key, "window_start"))
    candidates = rows.join(hot_windows, [key, "window_start"], "left_semi")
    return (numbered(candidates, [key, "window_start"], "ts", "request_id", "call_number",
                     piece_rows)
            .filter(F.col("call_number") > calls)
            .select("request_id", key, "window_start", "call_number"))


# ----------------------------------------------------- gateway request log

USAGE_BY_MINUTE_COLUMNS = ("timestamp_ms", "status_code", "total_tokens")
USAGE_BY_MINUTE_SCHEMA = ("time_bucket string, status_code int, request_count bigint, "
                          "total_tokens bigint")


def missing_columns(df: DataFrame, required: Sequence[str]) -> list[str]:
    return [c for c in required if c not in df.columns]


def usage_by_minute(payload: DataFrame, limit: int = 20) -> DataFrame:
    """Newest per-minute request counts and tokens by status code.

    The gateway adds columns to its log over time; if any required column
    is missing the result is empty and the error names what is missing.
    """
    missing = missing_columns(payload, USAGE_BY_MINUTE_COLUMNS)
    if missing:
        log.warning("request log lacks columns: %s", ", ".join(missing))
        return payload.sparkSession.createDataFrame([], USAGE_BY_MINUTE_SCHEMA)
    bucket = F.date_format(F.date_trunc("minute", millis_to_ts("timestamp_ms")), "yyyy-MM-dd HH:mm")
    return (payload.filter(F.col("timestamp_ms").isNotNull())
            .groupBy(bucket.alias("time_bucket"), "status_code")
            .agg(F.count(F.lit(1)).alias("request_count"), F.sum("total_tokens").alias("total_tokens"))
            .orderBy(F.col("time_bucket").desc(), F.col("status_code").asc())
            .limit(limit))


def requests_for_user(payload: DataFrame, user: str) -> DataFrame:
    """One caller's requests from the shared log (exact match)."""
    return (payload.filter(F.col("client_user_id") == F.lit(user))
            .select("request_id", "client_user_id", "timestamp_ms", "status_code",
                    "total_tokens", "execution_ms"))


def tag_value(tags_col: str, key: str) -> F.Column:
    """A usage tag's value; null map, missing key and empty value all give null."""
    return F.nullif(F.try_element_at(F.col(tags_col), F.lit(key)), F.lit(""))


def chargeback(payload: DataFrame, tag_key: str = "team",
               usd_per_token: float = USD_PER_TOKEN) -> DataFrame:
    """Estimated spend per usage-tag value; untagged requests form the null bucket."""
    return (payload.groupBy(tag_value("usage_tags", tag_key).alias("tag_value"))
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.coalesce(F.sum("total_tokens"), F.lit(0)).cast("bigint").alias("total_tokens"))
            .withColumn("est_cost_usd", _est_cost(F.col("total_tokens"), usd_per_token)))


def user_cost_estimate(payload: DataFrame, usd_per_token: float = USD_PER_TOKEN) -> DataFrame:
    """Per caller: requests, failures, tokens and estimated spend, largest first."""
    return (payload.groupBy("client_user_id")
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.count_if(F.col("status_code") != 200).alias("failed"),
                 F.coalesce(F.sum("total_tokens"), F.lit(0)).cast("bigint").alias("total_tokens"))
            .withColumn("est_cost_usd", _est_cost(F.col("total_tokens"), usd_per_token))
            .orderBy(F.col("est_cost_usd").desc(), F.col("client_user_id").asc_nulls_first()))


def budget_alerts(payload: DataFrame, budgets: DataFrame, tag_key: str = "team",
                  usd_per_token: float = USD_PER_TOKEN) -> DataFrame:
    """Month-to-date spend per team against its budget and the first day over it.

    Requests are reduced to one row per team and day before the running sum,
    so the window sees at most 31 rows per team and month.  The budget table
    is one row per team; teams without a budget give no rows.
    """
    ts = millis_to_ts("timestamp_ms")
    daily = (payload.select(tag_value("usage_tags", tag_key).alias("team"),
                            F.to_date(ts).alias("day"),
                            F.coalesce(flat_cost("total_tokens", usd_per_token),
                                       F.lit(0).cast("decimal(38,4)")).alias("spend"))
             .filter(F.col("team").isNotNull() & F.col("day").isNotNull())
             .groupBy("team", "day").agg(F.sum("spend").alias("spend")))
    month_window = (Window.partitionBy("team", "month").orderBy("day")
                    .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    budget = bounded_broadcast(budgets.select("team", F.col("monthly_usd").alias("budget_usd")))
    with_budget = (daily.join(budget, "team", "inner")
                   .withColumn("month", F.trunc("day", "month"))
                   .withColumn("mtd", F.sum("spend").over(month_window)))
    return (with_budget.groupBy("team", "month")
            .agg(F.round(F.sum("spend"), 4).cast("double").alias("spend_usd"),
                 F.first("budget_usd").alias("budget_usd"),
                 F.min(F.when(F.col("mtd") > F.col("budget_usd"), F.col("day")))
                 .alias("first_over_day")))
