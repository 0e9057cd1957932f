"""Dashboard refresh jobs: compute every tile and write it as a table.

Each tile is an independent aggregate over the same source, written to
``<out>/<tile>``.  The result lists the tiles with their row counts and
paths, read back from what was written, so a failed write cannot look
like a refreshed tile.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltaic.operators import cost as cost_ops
from voltaic.operators import usage as usage_ops
from voltaic.plans.common import load
from voltaic.session import new_run_path
from voltaic.sources import ledger as ledger_io


def _write_tiles(spark: SparkSession, out: str,
                 tiles: dict[str, Callable[[], DataFrame]], parallel: int = 4) -> DataFrame:
    """Write every tile; tiles are independent jobs, so a few run at once."""
    def write(item: tuple[str, Callable[[], DataFrame]]) -> tuple[str, str]:
        name, build = item
        path = f"{out}/{name}"
        build().write.mode("overwrite").parquet(path)
        return name, path

    with ThreadPoolExecutor(max_workers=parallel) as pool:
        written = list(pool.map(write, tiles.items()))
    listed = [spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows"))
              .select(F.lit(name).alias("tile"), "rows", F.lit(path).alias("path"))
              for name, path in written]
    return reduce(DataFrame.unionByName, listed)


def finops_dashboard_refresh(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Import the cost ledger, then write the total, provider, task, daily,
    strategy and unified-cost tiles."""
    out = out or new_run_path(spark, "finops_dashboard")
    text = load(spark, data_dir, "cost_ledger")
    payload = load(spark, data_dir, "gateway_payload", ["total_tokens", "timestamp_ms"])
    ledger_io.import_ledger(spark, text, f"{out}/cost_table")
    return _write_tiles(spark, out, {
        "total_cost": lambda: cost_ops.total_cost(text),
        "cost_by_provider": lambda: cost_ops.cost_by_provider(text),
        "cost_by_task": lambda: cost_ops.cost_by_task(text),
        "daily_cost": lambda: cost_ops.daily_cost(text),
        "cost_by_strategy": lambda: cost_ops.cost_by_strategy(text),
        "unified_costs": lambda: cost_ops.unified_costs(text.select("ts", "provider", "cost_usd"),
                                                        payload),
    })


def usage_dashboard_refresh(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write the daily, per-user, hourly, status-count and status-share tiles."""
    out = out or new_run_path(spark, "usage_dashboard")
    usage = load(spark, data_dir, "gateway_usage")
    return _write_tiles(spark, out, {
        "daily_usage": lambda: usage_ops.daily_usage(usage),
        "user_usage": lambda: usage_ops.user_usage(usage),
        "hourly_usage": lambda: usage_ops.hourly_usage(usage),
        "status_counts": lambda: usage_ops.status_counts(usage),
        "status_share": lambda: usage_ops.status_share(usage),
    })
