"""Jobs over the stored tables, checked against reference SQL and the jobs' own laws."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from eventide.plans import analytics, compaction, monitoring, rollup_jobs, storage, topics
from eventide.sources.tables import read_table
from tests.helpers import assert_same_rows, duckdb_rows, ts

CHECKED = [
    (rollup_jobs.views_per_minute_job, rollup_jobs.VIEWS_PER_MINUTE_SQL),
    (rollup_jobs.revenue_by_minute_job, rollup_jobs.REVENUE_BY_MINUTE_SQL),
    (rollup_jobs.conversions_per_minute_job, rollup_jobs.CONVERSIONS_PER_MINUTE_SQL),
    (rollup_jobs.merge_view_parts_job, rollup_jobs.MERGE_VIEW_PARTS_SQL),
    (rollup_jobs.expire_rollup_job, rollup_jobs.EXPIRE_ROLLUP_SQL),
    (rollup_jobs.trailing_period_job, rollup_jobs.TRAILING_PERIOD_SQL),
    (compaction.compact_view_parts_job, rollup_jobs.COMPACT_VIEW_PARTS_SQL),
    (storage.write_events_job, storage.WRITE_EVENTS_SQL),
    (storage.read_view_range_job, storage.READ_VIEW_RANGE_SQL),
    (topics.read_records_job, topics.READ_RECORDS_SQL),
    (analytics.top_products_job, analytics.TOP_PRODUCTS_SQL),
    (analytics.top_products_from_parts_job, analytics.TOP_PRODUCTS_FROM_PARTS_SQL),
    (analytics.top_products_every_period_job, analytics.TOP_PRODUCTS_EVERY_PERIOD_SQL),
    (analytics.validate_product_queries_job, analytics.VALIDATE_PRODUCT_QUERIES_SQL),
    (analytics.answer_product_queries_job, analytics.ANSWER_PRODUCT_QUERIES_SQL),
    (monitoring.request_count_samples_job, monitoring.REQUEST_COUNT_SAMPLES_SQL),
    (monitoring.counter_rate_job, monitoring.COUNTER_RATE_SQL),
    (monitoring.latency_quantile_job, monitoring.LATENCY_QUANTILE_SQL),
    (monitoring.worker_processed_rate_job, monitoring.WORKER_PROCESSED_RATE_SQL),
    (monitoring.processed_rate_job, monitoring.PROCESSED_RATE_SQL),
    (monitoring.dashboard_panels_job, monitoring.DASHBOARD_PANELS_SQL),
]


@pytest.mark.parametrize("job,sql", CHECKED, ids=[j.__name__ for j, _ in CHECKED])
def test_job_matches_reference_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), duckdb_rows(sf001, sql))


def test_consumed_rows_reconcile_with_records(spark, sf001):
    stored = topics.consume_topics_to_tables_job(spark, sf001)
    decoded = topics.decode_records_job(spark, sf001)
    records_in = read_table(spark, sf001, "topic_records")
    nulls = records_in.where(F.col("value").isNull()).count()
    bad_seconds = decoded.where(F.col("decoded") & ~(F.col("seconds").isNull() | F.col("seconds").between(0, 4294967295))).count()
    undecoded = decoded.where(~F.col("decoded")).count()
    assert records_in.count() == stored.count() + undecoded + bad_seconds + nulls


def test_rollups_from_records_equal_consumed_views(spark, sf001):
    direct = topics.rollups_from_records_job(spark, sf001)
    stored = topics.consume_topics_to_tables_job(spark, sf001).where("kind = 'view'")
    from eventide.operators.rollups import views_per_minute

    assert sorted(direct.collect()) == sorted(views_per_minute(stored).collect())


def test_json_bodies_render_ranked_answers(spark, sf001):
    bodies = {r.request_id: json.loads(r.body) for r in analytics.top_products_json_job(spark, sf001).collect()}
    answers = analytics.answer_product_queries_job(spark, sf001).collect()
    valid = analytics.validate_product_queries_job(spark, sf001).where("valid").count()
    assert len(bodies) == valid
    for a in answers:
        assert bodies[a.request_id][a.rank - 1] == {"product_id": a.product_id, "count": a["count"]}


def test_compaction_publishes_whole_versions(spark, sf001, tmp_path):
    parts = read_table(spark, sf001, "view_minute_parts")
    store = str(tmp_path / "store")
    assert compaction.current_rollup(spark, store).count() == 0
    assert compaction.compact_rollup(parts, store, as_of=rollup_jobs.MAINTENANCE_AS_OF) == 1
    first = sorted(compaction.current_rollup(spark, store).collect())
    os.makedirs(os.path.join(store, "base", "v=2-unfinished"))
    assert sorted(compaction.current_rollup(spark, store).collect()) == first
    assert compaction.compact_rollup(parts, store, as_of=rollup_jobs.MAINTENANCE_AS_OF) == 2
    assert sorted(compaction.current_rollup(spark, store).collect()) == first
    from eventide.operators import ranking

    for period in ("1h", "6h", "24h"):
        a = ranking.top_products(parts, limit=20, period=period, metric="views", as_of=rollup_jobs.MAINTENANCE_AS_OF)
        b = ranking.top_products(
            compaction.current_rollup(spark, store), limit=20, period=period, metric="views",
            as_of=rollup_jobs.MAINTENANCE_AS_OF,
        )
        assert a.collect() == b.collect()


def test_end_to_end_scenario_from_json(spark, tmp_path):
    """Ten views of A and three of B half an hour ago, ten of B ninety minutes ago; the bodies are made up for the test."""
    views = [("a", "2024-01-30T11:30:00Z")] * 10 + [("b", "2024-01-30T11:30:00Z")] * 3 + [("b", "2024-01-30T10:30:00Z")] * 10
    rows = []
    for i, (p, t) in enumerate(views):
        body = {
            "user_id": f"00000001-0000-4000-8000-{i:012d}", "product_id": f"00000002-0000-4000-8000-00000000000{p}",
            "timestamp": t, "session_id": f"00000003-0000-4000-8000-{i:012d}",
            "metadata": {"source": "web", "duration_ms": 1000, "referrer": "https://example.com"},
        }
        rows.append((i, "/api/v1/events/view", ts("2024-01-30 11:59:00"), json.dumps(body)))
    tables = str(tmp_path / "tables")
    os.makedirs(tables)
    spark.createDataFrame(rows, "body_id long, route string, received_at timestamp, body string").coalesce(1).write.parquet(
        os.path.join(tables, "event_bodies.parquet")
    )
    one = analytics.end_to_end_top_products_job(spark, tables, as_of=ts("2024-01-30 12:00:00"), period="1h")
    two = analytics.end_to_end_top_products_job(spark, tables, as_of=ts("2024-01-30 12:00:00"), period="2h")
    pa, pb = "00000002-0000-4000-8000-00000000000a", "00000002-0000-4000-8000-00000000000b"
    assert [tuple(r) for r in one.orderBy("rank").collect()] == [(1, pa, 10), (2, pb, 3)]
    assert [tuple(r) for r in two.orderBy("rank").collect()] == [(1, pb, 13), (2, pa, 10)]


def test_approximate_top_on_stored_views(spark, sf001):
    views = read_table(spark, sf001, "view_events")
    exact = {r.product_id: r["count"] for r in views.groupBy("product_id").count().collect()}
    n = sum(exact.values())
    approx = analytics.top_products_approx_job(spark, sf001).collect()
    c20 = sorted(exact.values(), reverse=True)[19]
    assert len(approx) <= 20
    for r in approx:
        assert abs(r.est - exact[r.product_id]) <= 0.001 * n
        assert exact[r.product_id] >= c20 - 2 * 0.001 * n
    must = {p for p, c in exact.items() if c >= c20 + 2 * 0.001 * n}
    assert must <= {r.product_id for r in approx}


def test_p95_approx_rank_error(spark, sf001):
    out = monitoring.request_latency_p95_approx_job(spark, sf001)
    log = read_table(spark, sf001, "request_log")
    start = F.timestamp_seconds(
        F.lit(int(monitoring.SPAN_START.replace(tzinfo=__import__("datetime").timezone.utc).timestamp()))
        + F.floor((F.unix_seconds("ts") - F.unix_seconds(F.lit("2025-06-02 00:00:00").cast("timestamp"))) / 300) * 300
    )
    keyed = log.select("job", "endpoint", start.alias("window_start"), "duration_s")
    check = keyed.join(out, ["job", "endpoint", "window_start"]).groupBy("job", "endpoint", "window_start").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("duration_s") <= F.col("p95_s")).alias("at_or_below"),
        F.count_if(F.col("duration_s") < F.col("p95_s")).alias("below"),
        F.first("requests").alias("requests"),
    )
    assert check.count() == out.count()
    bad = check.where(
        (F.col("n") != F.col("requests"))
        | (F.col("at_or_below") < 0.94 * F.col("n"))
        | (F.col("below") > 0.96 * F.col("n"))
    )
    assert bad.count() == 0


def test_range_reads_prune_day_partitions(spark, sf001):
    from eventide.operators.ranking import top_products_from_views
    from eventide.schemas import stored_event
    from eventide.sources.tables import read_events, read_view_range

    path = storage.write_events_job(spark, sf001)
    stored = read_events(spark, path.inputFiles()[0].split("/day=")[0], "view")
    ranged = read_view_range(stored, storage.RANGE_START, storage.RANGE_STOP)
    plan = ranged._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(day" in plan
    given = read_view_range(read_table(spark, sf001, "view_events"), storage.RANGE_START, storage.RANGE_STOP)
    cols = [f.name for f in stored_event("view").fields]
    assert sorted(ranged.select(*cols).collect()) == sorted(given.collect())
    top = top_products_from_views(stored, limit=20, period="24h", metric="views", as_of=analytics.DAILY_AS_OF)
    assert top.collect() == analytics.top_products_job(spark, sf001).collect()
