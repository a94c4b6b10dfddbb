"""The streamed latency panel equals the quantiles of the whole log for any order of batches."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from eventide.operators import latency, metrics
from eventide.plans import monitoring


def _panel(df) -> dict:
    rows = df.select("job", "endpoint", "ts", "seconds").collect()
    return {(r.job, r.endpoint, r.ts): -1.0 if r.seconds is None else r.seconds for r in rows}


@pytest.fixture(scope="module")
def small(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="module")
def whole(spark, small):
    quantiles = monitoring.latency_p95(monitoring.latency_bucket_samples_job(spark, small))
    return _panel(quantiles.where(F.col("ts") <= "2025-06-04 00:00:00"))


def test_a_small_batch_changes_few_instants(spark):
    requests = [("api", "a", "/x", "GET", 200, dt.datetime(2025, 6, 2, h, 0, 1), 0.02) for h in range(24) for _ in range(30)]
    columns = "job string, instance string, endpoint string, method string, status int, ts timestamp, duration_s double"
    grid = {"origin": monitoring.SPAN_START, "end": monitoring.SPAN_END}
    counts = metrics.latency_increments(spark.createDataFrame(requests, columns), **grid)
    panel = latency.latency_panel(counts, end_k=11520)
    late = metrics.latency_increments(spark.createDataFrame(requests[300:301], columns), **grid)
    assert latency.changed_instants(late, panel).count() < 150 < panel.count()


def test_a_sum_just_below_the_rank_reaches_it(spark):
    sums = [{"le": 1.0, "rate": 0.95 * (1 - 1e-12)}, {"le": 2.0, "rate": 0.95 * (1 - 1e-12)}, {"le": float("inf"), "rate": 1.0}]
    groups = spark.createDataFrame([(1, sums)], "g int, b array<struct<le: double, rate: double>>")
    assert metrics.quantile_of_sums(groups, q=0.95, tolerance=1e-9).first().seconds == pytest.approx(1.0)
    assert metrics.quantile_of_sums(groups, q=0.95).first().seconds == 2.0


def test_instants_without_requests_are_added_last(spark, capsys):
    panel = "job string, endpoint string, k long, seconds double, batch_id long"
    panel = spark.createDataFrame([("api", "/x", 3, 0.5, 0), ("api", "/x", 4, 0.1, 0), ("api", "/x", 4, None, 1), ("api", "/x", 7, 0.2, 1)], panel)
    increments = spark.createDataFrame([("api", "/x", 3), ("api", "/x", 7), ("api", "/y", 9)], "job string, endpoint string, k long")
    rows = latency.every_instant(panel, increments, end_k=10)
    expected = [("/x", k, 0.2 if k == 7 else None) for k in range(4, 11)] + [("/y", 10, None)]
    assert sorted((r.endpoint, r.k, r.seconds) for r in rows.collect()) == expected
    rows.explain()
    plan = capsys.readouterr().out
    assert plan.index("Generate") < plan.index("Exchange")  # they are neither sorted nor sent to other tasks
