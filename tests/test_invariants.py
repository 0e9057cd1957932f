"""Laws that hold between jobs, and independence from the partition count."""

from __future__ import annotations

import math

import pytest

from voltaic.operators import cost as cost_ops
from voltaic.plans import cost, fleet, governance, usage
from voltaic.plans.common import ADMIN, load

from oracle import rows_of


def _total(df, col):
    return sum(r[col] for r in df.collect() if r[col] is not None)


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_cost_reports_reconcile_with_the_total(spark, request, which):
    data_dir = request.getfixturevalue(which)
    text = load(spark, data_dir, "cost_ledger")
    typed_sum = cost_ops.typed_ledger(text).agg({"cost_usd": "sum"}).collect()[0][0]
    total = cost.total_cost(spark, data_dir).collect()[0]
    assert math.isclose(total["total_cost_usd"], float(typed_sum), abs_tol=5e-5)
    for job, col, places in [(cost.cost_by_provider, "total_cost", 4), (cost.cost_by_task, "cost", 6),
                             (cost.daily_cost, "daily_cost", 6), (cost.cost_by_strategy, "total_cost", 6)]:
        rows = job(spark, data_dir).collect()
        assert math.isclose(sum(r[col] for r in rows if r[col] is not None), float(typed_sum),
                            abs_tol=len(rows) * 0.5 * 10 ** -places + 1e-9)
    for job, col in [(cost.cost_by_provider, None), (cost.daily_cost, "requests"),
                     (cost.cost_by_strategy, "requests")]:
        if col:
            assert _total(job(spark, data_dir), col) == total["total_requests"]


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_policy_views(spark, request, which):
    data_dir = request.getfixturevalue(which)
    raw = load(spark, data_dir, "telemetry")
    admin = governance.governed_view(spark, data_dir, ADMIN)
    assert admin.exceptAll(raw).count() == 0 and raw.exceptAll(admin).count() == 0
    counts = governance.location_counts(spark, data_dir, ADMIN)
    assert _total(counts, "cnt") == raw.count()
    assert governance.location_counts(spark, data_dir).count() <= 1
    assert governance.column_mask_view(spark, data_dir).select("vehicle_id").distinct().count() == 1


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_gateway_totals(spark, request, which):
    data_dir = request.getfixturevalue(which)
    n = load(spark, data_dir, "gateway_payload").count()
    assert _total(usage.chargeback_by_tag(spark, data_dir), "requests") == n
    share = usage.status_share(spark, data_dir).collect()
    assert sum(r["count"] for r in share) == load(spark, data_dir, "gateway_usage").count()
    assert abs(sum(r["pct"] for r in share) - 100) <= 0.05 * len(share)


@pytest.mark.parametrize("job", [fleet.vehicle_status_report, fleet.daily_fleet_kpis,
                                 usage.rate_limit_audit, cost.price_calls, fleet.hottest_trips],
                         ids=lambda j: j.__name__)
def test_results_do_not_depend_on_partition_count(spark, sf_small, job):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for parts in ("1", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            df = job(spark, sf_small)
            results.append(sorted(rows_of([r.asDict() for r in df.collect()], df.columns), key=str))
        assert results[0] == results[1]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
