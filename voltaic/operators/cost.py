"""Routed-call costs: response assembly, pricing, routing and ledger reports.

Lookup tables (prices, routes) are reduced to one row per key and broadcast
behind a size check.  Ledger reports read the text ledger through
``typed_ledger`` and aggregate exact decimals; rounding happens once, on the
final sums.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltaic.functions.columns import empty_to_null, flat_cost, is_filled, millis_to_ts
from voltaic.functions.lookup import bounded_broadcast
from voltaic.sources.ledger import TS_SHAPE, cast_field, typed_ledger

COSTFIRST_PREFIX = "costfirst:"
USD_PER_TOKEN = 0.0001


# ------------------------------------------------------ response assembly

def fold_chunks(chunks: DataFrame) -> DataFrame:
    """One row per request from its streamed chunks (rows may come shuffled).

    Text joins non-empty content in ``seq`` order.  Model and token counts
    are the values on the highest-``seq`` chunk that carries a non-empty,
    non-zero value (they are cumulative, never summed).  ``max_by`` keeps
    those three as partial aggregates; only the text needs the request's
    chunks together, and one response is a bounded group.
    """
    def last_set(c: str, valid: Column) -> Column:
        return F.max_by(F.col(c), F.when(valid, F.col("seq")))

    pieces = F.collect_list(F.when(is_filled("content"), F.struct("seq", "content")))
    return chunks.groupBy("request_id").agg(
        F.max("task").alias("task"),
        F.array_join(F.transform(F.array_sort(pieces), lambda p: p["content"]), "").alias("text"),
        last_set("model", is_filled("model")).alias("model"),
        F.coalesce(last_set("input_tokens", F.col("input_tokens") != 0), F.lit(0))
        .cast("bigint").alias("input_tokens"),
        F.coalesce(last_set("output_tokens", F.col("output_tokens") != 0), F.lit(0))
        .cast("bigint").alias("output_tokens"),
        F.count(F.lit(1)).alias("chunks"),
        F.max("received_at").alias("last_received_at"))


def assemble_responses(chunks: DataFrame) -> DataFrame:
    return fold_chunks(chunks).drop("last_received_at")


# ---------------------------------------------------------------- pricing

def best_prices(prices: DataFrame) -> DataFrame:
    """One price row per model: lowest priority wins, then lowest provider."""
    return prices.groupBy("model").agg(F.min_by(
        F.struct("provider", "cost_per_1k_in", "cost_per_1k_out"),
        F.struct("priority", "provider")).alias("price"))


def token_cost(in_tok: Column, out_tok: Column) -> Column:
    """in/1000 * price_in + out/1000 * price_out as an exact decimal."""
    return (in_tok.cast("decimal(20,0)") * F.col("price.cost_per_1k_in")
            + out_tok.cast("decimal(20,0)") * F.col("price.cost_per_1k_out")) / 1000


def priced_calls(calls: DataFrame, prices: DataFrame) -> DataFrame:
    """Calls with provider, exact decimal ``cost`` and ``priced``."""
    lookup = bounded_broadcast(best_prices(prices))
    joined = calls.join(lookup, "model", "left")
    priced = F.col("price").isNotNull()
    return joined.withColumns({
        "priced": priced,
        "provider": F.coalesce(F.col("price.provider"), empty_to_null("model"), F.lit("unknown")),
        "cost": F.when(priced, token_cost(F.col("input_tokens"), F.col("output_tokens")))
                 .otherwise(F.lit(0).cast("decimal(38,12)")),
    }).drop("price")


def price_calls(calls: DataFrame, prices: DataFrame) -> DataFrame:
    """Price each call from the provider price list; unlisted models cost 0."""
    return priced_calls(calls, prices).select(
        "request_id", "model", "input_tokens", "output_tokens", "provider",
        F.col("cost").cast("double").alias("cost_usd"), "priced")


def iso_text(ts: Column) -> Column:
    """ISO 'yyyy-MM-ddTHH:mm:ss[.ffffff]' in the session zone; no fraction when zero."""
    frac = F.pmod(F.unix_micros(ts), F.lit(1_000_000))
    return F.concat(F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss"),
                    F.when(frac != 0, F.concat(F.lit("."), F.lpad(frac.cast("string"), 6, "0")))
                    .otherwise(F.lit("")))


def ledger_lines(chunks: DataFrame, prices: DataFrame) -> DataFrame:
    """Priced calls as text ledger lines, with ``request_id`` to identify them."""
    calls = fold_chunks(chunks)
    return priced_calls(calls, prices).select(
        "request_id",
        iso_text(F.col("last_received_at")).alias("ts"),
        F.coalesce("task", F.lit("")).alias("task"),
        "provider",
        F.coalesce("model", F.lit("")).alias("model"),
        F.col("input_tokens").cast("string").alias("in_tok"),
        F.col("output_tokens").cast("string").alias("out_tok"),
        F.round("cost", 6).cast("decimal(18,6)").cast("string").alias("cost_usd"))


# ---------------------------------------------------------------- routing

def split_task(task: Column) -> tuple[Column, Column]:
    """(route_set, task_type) from a logged task such as 'costfirst:report'."""
    cost_first = task.startswith(COSTFIRST_PREFIX)
    route_set = F.when(cost_first, F.lit("costfirst")).otherwise(F.lit("default"))
    task_type = F.when(cost_first, F.substring(task, len(COSTFIRST_PREFIX) + 1, 1 << 30)) \
        .otherwise(task)
    return route_set, task_type


def available_providers(prices: DataFrame) -> DataFrame:
    return prices.filter(F.col("available")).select("provider").distinct()


def route_choices(routes: DataFrame, prices: DataFrame) -> DataFrame:
    """Per (route_set, task): the first listed provider that is available."""
    listed = routes.select("route_set", "task",
                           F.posexplode("providers").alias("pos", "provider"))
    usable = listed.join(available_providers(prices), "provider", "left_semi")
    return usable.groupBy("route_set", "task").agg(
        F.min_by("provider", "pos").alias("route_provider"))


def route_tasks(requests: DataFrame, routes: DataFrame, prices: DataFrame,
                primary: str = "prov_a", fallback: str = "prov_b",
                override: str | None = None) -> DataFrame:
    """Choose a provider per request: override, route, primary, then fallback.

    ``requests`` has ``request_id`` and ``task``.  Primary availability is
    a scalar subquery over the price list, computed once per query.
    """
    route_set, task_type = split_task(F.col("task"))
    primary_ok = (available_providers(prices)
                  .agg(F.count_if(F.col("provider") == primary) > 0).scalar())
    choices = bounded_broadcast(route_choices(routes, prices)
                                .withColumnRenamed("task", "task_type"))
    keyed = requests.select("request_id", "task", route_set.alias("route_set"),
                            task_type.alias("task_type"))
    joined = keyed.join(choices, ["route_set", "task_type"], "left")
    if override is not None:
        provider, reason = F.lit(override), F.lit("override")
    else:
        has_route = F.col("route_provider").isNotNull()
        provider = (F.when(has_route, F.col("route_provider"))
                    .when(primary_ok, F.lit(primary)).otherwise(F.lit(fallback)))
        reason = (F.when(has_route, F.lit("route"))
                  .when(primary_ok, F.lit("primary")).otherwise(F.lit("fallback")))
    return joined.select("request_id", "task", "route_set", provider.alias("provider"),
                         reason.alias("reason"))


def requests_from_chunks(chunks: DataFrame) -> DataFrame:
    """One (request_id, task) per streamed response."""
    return chunks.groupBy("request_id").agg(F.max("task").alias("task"))


def failover_report(chunks: DataFrame, routes: DataFrame, prices: DataFrame,
                    primary: str = "prov_a", fallback: str = "prov_b") -> DataFrame:
    """Per request day, route set and task: requests served by their route or by a fallback.

    A request's day is the UTC date of its first chunk.  The routing
    decision is ``route_tasks``'; the report counts each reason, so a rise
    in ``to_primary`` or ``to_fallback`` shows listed providers being
    unavailable.
    """
    requests = chunks.groupBy("request_id").agg(
        F.max("task").alias("task"), F.to_date(F.min("received_at")).alias("day"))
    decided = route_tasks(requests.select("request_id", "task"), routes, prices, primary,
                          fallback).join(requests.select("request_id", "day"), "request_id")
    reason = F.col("reason")
    return (decided.groupBy("day", "route_set", "task")
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.count_if(reason == "route").alias("routed"),
                 F.count_if(reason == "primary").alias("to_primary"),
                 F.count_if(reason == "fallback").alias("to_fallback")))


def routing_replay(ledger: DataFrame, routes: DataFrame, prices: DataFrame,
                   primary: str = "prov_a", fallback: str = "prov_b") -> DataFrame:
    """What all logged calls would cost under each routing table, per task.

    Cost is linear in tokens, so tokens are summed per task first and only those sums are
    repriced.  A provider charges its available model of lowest priority number.  Tasks without an available
    route go to ``primary`` if that is available, else to ``fallback``, whose cost is null if it isn't either.
    """
    _, task_type = split_task(F.col("task"))
    logged = typed_ledger(ledger).groupBy(empty_to_null(task_type).alias("task_type")).agg(
        F.count(F.lit(1)).alias("calls"), F.sum("cost_usd").cast("double").alias("logged_cost_usd"),
        F.sum("in_tok").alias("in_tok"), F.sum("out_tok").alias("out_tok"))
    offers = prices.filter(F.col("available")).groupBy("provider").agg(F.min_by(
        F.struct("model", "cost_per_1k_in", "cost_per_1k_out"), F.struct("priority", "model")).alias("price"))
    primary_ok = offers.agg(F.count_if(F.col("provider") == primary) > 0).scalar()
    route_sets = routes.agg(F.collect_set("route_set")).scalar()
    choices = bounded_broadcast(route_choices(routes, prices).withColumnRenamed("task", "task_type"))
    return (logged.withColumn("route_set", F.explode(route_sets))
            .join(choices, ["route_set", "task_type"], "left")
            .withColumn("provider", F.coalesce("route_provider", F.when(primary_ok, F.lit(primary)), F.lit(fallback)))
            .join(bounded_broadcast(offers), "provider", "left")
            .select("task_type", "route_set", "provider", F.col("price.model").alias("model"), "calls",
                    "logged_cost_usd", token_cost(F.col("in_tok"), F.col("out_tok")).cast("double")
                    .alias("replayed_cost_usd")))


# ---------------------------------------------------------- ledger reports

def _strategy(task: Column) -> Column:
    return F.when(task.startswith(COSTFIRST_PREFIX), F.lit("cost-first")).otherwise(F.lit("default"))


def total_cost(ledger: DataFrame) -> DataFrame:
    """Total cost (4 places) and number of lines over the text ledger."""
    typed = typed_ledger(ledger)
    return typed.agg(F.round(F.sum("cost_usd"), 4).cast("double").alias("total_cost_usd"),
                     F.count(F.lit(1)).alias("total_requests"))


def cost_by_provider(ledger: DataFrame) -> DataFrame:
    typed = typed_ledger(ledger)
    return (typed.groupBy("provider")
            .agg(F.round(F.sum("cost_usd"), 4).cast("double").alias("total_cost"),
                 F.sum("in_tok").alias("total_input_tokens"),
                 F.sum("out_tok").alias("total_output_tokens"))
            .orderBy(F.col("total_cost").desc(), F.col("provider").asc()))


def cost_by_task(ledger: DataFrame) -> DataFrame:
    typed = typed_ledger(ledger)
    return (typed.groupBy("task", "provider")
            .agg(F.round(F.sum("cost_usd"), 6).cast("double").alias("cost"))
            .orderBy(F.col("cost").desc(), F.col("task").asc_nulls_first(),
                     F.col("provider").asc_nulls_first()))


def daily_cost(ledger: DataFrame) -> DataFrame:
    typed = typed_ledger(ledger)
    return (typed.groupBy(F.to_date("ts").alias("date"))
            .agg(F.round(F.sum("cost_usd"), 6).cast("double").alias("daily_cost"),
                 F.count(F.lit(1)).alias("requests"))
            .orderBy("date"))


def cost_by_strategy(ledger: DataFrame) -> DataFrame:
    typed = typed_ledger(ledger)
    return (typed.groupBy(_strategy(F.col("task")).alias("routing_strategy"))
            .agg(F.round(F.sum("cost_usd"), 6).cast("double").alias("total_cost"),
                 F.count(F.lit(1)).alias("requests")))


def routing_strategy_by_task(ledger: DataFrame) -> DataFrame:
    """Per task type and strategy: calls, total and mean cost, mean output tokens."""
    typed = typed_ledger(ledger)
    _, task_type = split_task(F.col("task"))
    return (typed.groupBy(task_type.alias("task_type"), _strategy(F.col("task")).alias("strategy"))
            .agg(F.count(F.lit(1)).alias("requests"), F.sum("cost_usd").alias("total"),
                 F.avg(F.col("out_tok").cast("double")).alias("avg_output_tokens"))
            .select("task_type", "strategy", "requests",
                    F.round("total", 6).cast("double").alias("total_cost"),
                    F.round(F.col("total") / F.col("requests"), 6).cast("double").alias("avg_cost"),
                    "avg_output_tokens"))


def latest_costs(ledger: DataFrame, n: int = 20) -> DataFrame:
    """The newest ``n`` ledger lines, typed, in a total order."""
    typed = typed_ledger(ledger)
    return typed.orderBy(F.col("ts").desc_nulls_last(),
                         *[F.col(c).asc_nulls_first() for c in
                           ("provider", "model", "task", "in_tok", "out_tok", "cost_usd")]).limit(n)


def ledger_price_audit(ledger: DataFrame, prices: DataFrame) -> DataFrame:
    """Reprice each line from the price list and count lines whose cost disagrees."""
    typed = typed_ledger(ledger)
    lookup = bounded_broadcast(best_prices(prices))
    joined = typed.join(lookup, "model", "left")
    priced = F.col("price").isNotNull()
    repriced = F.when(priced, token_cost(F.col("in_tok"), F.col("out_tok"))) \
        .otherwise(F.lit(0).cast("decimal(38,12)"))
    mismatch = F.abs(F.col("cost_usd") - F.round(F.col("repriced"), 6)) > F.lit(0.000001)
    return (joined.withColumns({"priced": priced, "repriced": repriced})
            .groupBy("model", "provider")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count_if("priced").alias("priced_lines"),
                 F.count_if(mismatch).alias("mismatched_lines"),
                 F.sum("cost_usd").cast("double").alias("logged_cost"),
                 F.sum("repriced").cast("double").alias("repriced_cost")))


def unified_costs(ledger: DataFrame, payload: DataFrame,
                  usd_per_token: float = USD_PER_TOKEN) -> DataFrame:
    """Ledger costs and estimated gateway costs in one list, newest first."""
    external = ledger.select(F.lit("external").alias("source"), "provider",
                             F.col("cost_usd").try_cast("double").alias("cost"),
                             cast_field(F.col("ts"), "timestamp", TS_SHAPE).alias("ts"))
    gateway = payload.select(F.lit("gateway").alias("source"), F.lit("gateway").alias("provider"),
                             flat_cost("total_tokens", usd_per_token).cast("double").alias("cost"),
                             F.date_trunc("second", millis_to_ts("timestamp_ms")).alias("ts"))
    # Rows at the same second keep a fixed order: source, provider, cost.
    return external.unionByName(gateway).orderBy(
        F.col("ts").desc_nulls_last(), F.col("source").asc(), F.col("provider").asc_nulls_first(),
        F.col("cost").asc_nulls_first())
