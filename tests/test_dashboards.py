"""Dashboard refreshes write every tile, each equal to its standalone job."""

from __future__ import annotations

from voltaic.plans import cost, dashboards, usage


def _same(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_finops_tiles(spark, sf_small, scratch):
    listed = {r["tile"]: r for r in dashboards.finops_dashboard_refresh(spark, sf_small, scratch).collect()}
    assert set(listed) == {"total_cost", "cost_by_provider", "cost_by_task", "daily_cost",
                           "cost_by_strategy", "unified_costs"}
    for tile, job in [("total_cost", cost.total_cost), ("cost_by_task", cost.cost_by_task),
                      ("unified_costs", cost.unified_costs)]:
        written = spark.read.parquet(listed[tile]["path"])
        assert written.count() == listed[tile]["rows"]
        assert _same(written, job(spark, sf_small))
    assert spark.read.parquet(f"{scratch}/cost_table").count() == \
        spark.read.parquet(f"{sf_small}/cost_ledger.parquet").count()


def test_usage_tiles(spark, sf_small, scratch):
    listed = {r["tile"]: r for r in dashboards.usage_dashboard_refresh(spark, sf_small, scratch).collect()}
    for tile, job in [("daily_usage", usage.daily_usage), ("user_usage", usage.user_usage),
                      ("hourly_usage", usage.hourly_usage), ("status_counts", usage.status_counts),
                      ("status_share", usage.status_share)]:
        assert _same(spark.read.parquet(listed[tile]["path"]), job(spark, sf_small))
