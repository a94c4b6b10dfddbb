"""Physical plans of the main jobs: pushed filters, pruned columns, shuffles, no Python in hot paths."""

from __future__ import annotations

from eventide.plans import analytics, monitoring, rollup_jobs


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def shuffles(plan: str) -> int:
    return plan.count("Exchange hashpartitioning") + plan.count("Exchange rangepartitioning")


def test_top_products_plan(spark, sf001):
    plan = plan_of(analytics.top_products_job(spark, sf001))
    assert "PushedFilters: [IsNotNull(timestamp), GreaterThanOrEqual(timestamp," in plan
    assert "ReadSchema: struct<product_id:string,timestamp:timestamp>" in plan
    assert "TakeOrderedAndProject" in plan
    assert shuffles(plan) == 1
    assert "Python" not in plan and "ArrowEval" not in plan


def test_rollups_shuffle_once(spark, sf001):
    for job in (rollup_jobs.views_per_minute_job, rollup_jobs.revenue_by_minute_job, rollup_jobs.merge_view_parts_job):
        plan = plan_of(job(spark, sf001))
        assert shuffles(plan) == 1, job.__name__
        assert "partial_" in plan


def test_trailing_filter_reaches_the_scan(spark, sf001):
    plan = plan_of(analytics.top_products_from_parts_job(spark, sf001))
    assert "PushedFilters: [IsNotNull(minute), GreaterThanOrEqual(minute," in plan


def test_latency_quantile_reuses_partitioning(spark, sf001):
    plan = plan_of(monitoring.latency_quantile_job(spark, sf001))
    assert shuffles(plan) == 2
    assert "EqualTo(metric,api_http_requests_duration_seconds_bucket)" in plan
