"""Counter rates, histogram quantiles, sampled counters and processed rates on hand-computed cases."""

from __future__ import annotations

import math

import pytest

from eventide.operators import metrics
from tests.helpers import ts

ORIGIN = "2024-01-30 00:00:00"


def samples(spark, series):
    rows = []
    for name, points in series.items():
        for sec, value in points:
            rows.append((name, ts("2024-01-30 00:00:00").replace(second=0) + __import__("datetime").timedelta(seconds=sec), float(value)))
    return spark.createDataFrame(rows, "series string, ts timestamp, value double")


@pytest.mark.parametrize(
    "points,rate",
    [
        ([(15, 100), (30, 130), (45, 160), (60, 190)], 2.0),
        ([(15, 100), (30, 130), (45, 10), (60, 40)], 1.555556),
        ([(15, 0), (30, 30), (45, 60), (60, 90)], 1.5),
        ([(45, 100), (60, 130)], 0.75),
        ([(0, 70), (60, 100)], None),
    ],
)
def test_counter_rate_at_one_minute(spark, points, rate):
    df = samples(spark, {"a": points + [(p[0], p[1]) for p in points[:1]]})
    out = metrics.counter_rate(df, labels=("series",), origin=ORIGIN, range_s=60)
    got = {r.ts: r.rate for r in out.collect()}
    at = ts("2024-01-30 00:01:00")
    if rate is None:
        assert at not in got
    else:
        assert got[at] == pytest.approx(rate, abs=1e-6)


@pytest.mark.parametrize(
    "counts,p95",
    [((50, 90, 100, 100), 0.375), ((100, 100, 100, 100), 0.095), ((50, 80, 90, 100), 0.5), ((0, 0, 0, 0), None)],
)
def test_histogram_quantile(spark, counts, p95):
    rows = [("e", ts("2024-01-30 00:01:00"), le, float(c)) for le, c in zip((0.1, 0.25, 0.5, math.inf), counts)]
    df = spark.createDataFrame(rows, "endpoint string, ts timestamp, le double, rate double")
    out = metrics.histogram_quantile(df, by=("endpoint",), q=0.95).collect()
    assert len(out) == 1
    if p95 is None:
        assert out[0].seconds is None
    else:
        assert out[0].seconds == pytest.approx(p95, abs=1e-9)


def request_log(spark, rows):
    data = [(i, "api", "i1", ep, "GET", 200, ts(t), d) for i, (ep, t, d) in enumerate(rows)]
    return spark.createDataFrame(
        data, "request_id long, job string, instance string, endpoint string, method string, status int, ts timestamp, duration_s double"
    )


def test_request_count_and_bucket_samples(spark):
    log = request_log(spark, [("/a", "2024-01-30 00:00:01", 0.003), ("/a", "2024-01-30 00:00:15", 0.2),
                              ("/a", "2024-01-30 00:00:40", 20.0), ("/b", "2024-01-30 00:00:59", 0.01)])
    end = "2024-01-30 00:01:00"
    counts = metrics.request_count_samples(log, origin=ORIGIN, end=end)
    got = [(r.endpoint, r.ts.second + 60 * r.ts.minute, r.value) for r in counts.orderBy("endpoint", "ts").collect()]
    assert got == [("/a", 15, 2.0), ("/a", 30, 2.0), ("/a", 45, 3.0), ("/a", 60, 3.0), ("/b", 60, 1.0)]
    buckets = metrics.latency_bucket_samples(log, origin=ORIGIN, end=end)
    at = {(r.endpoint, r.ts.second + 60 * r.ts.minute, r.le): r.value for r in buckets.collect()}
    assert at[("/a", 15, 0.005)] == 1.0 and at[("/a", 15, 0.25)] == 2.0 and at[("/a", 60, 10.0)] == 2.0
    assert at[("/a", 60, math.inf)] == 3.0 and at[("/b", 60, 0.01)] == 1.0
    assert len(at) == 5 * len(metrics.LATENCY_BUCKETS)


def test_processed_rate_counts_replays_once(spark):
    rows = [("w", "view", 1, ts("2024-01-30 00:00:10"), 60), ("w", "view", 1, ts("2024-01-30 00:00:50"), 60),
            ("w", "view", 2, ts("2024-01-30 00:00:20"), 0)]
    log = spark.createDataFrame(rows, "worker string, kind string, batch_id long, ts timestamp, written long")
    out = {r.ts: r.rate for r in metrics.processed_rate(log, origin=ORIGIN).collect()}
    assert out[ts("2024-01-30 00:00:15")] == pytest.approx(1.0)
    assert out[ts("2024-01-30 00:01:00")] == pytest.approx(1.0)
    assert out[ts("2024-01-30 00:01:15")] == pytest.approx(0.0)
    assert ts("2024-01-30 00:01:30") not in out


def test_grid_rate_equals_general_rate(spark):
    import random

    rng = random.Random(3)
    rows = []
    for series in ("a", "b", "c"):
        start = rng.randrange(0, 20)
        value = float(rng.randrange(0, 50))
        for k in range(start, 40):
            value = value + rng.randrange(0, 9) if rng.random() > 0.08 else float(rng.randrange(0, 5))
            rows.append((series, ts("2024-01-30 00:00:00") + __import__("datetime").timedelta(seconds=15 * k), value))
    df = spark.createDataFrame(rows, "series string, ts timestamp, value double")
    general = metrics.counter_rate(df, labels=("series",), origin=ORIGIN, range_s=60)
    grid = metrics.grid_counter_rate(df, labels=("series",), range_s=60)
    last = max(r[1] for r in rows)
    g = {(r.series, r.ts): r.rate for r in general.collect() if r.ts <= last}
    h = {(r.series, r.ts): r.rate for r in grid.collect()}
    assert g.keys() == h.keys()
    for key in g:
        assert h[key] == pytest.approx(g[key], rel=1e-9, abs=1e-12)


def test_rates_of_runs_equal_those_of_all_samples(spark):
    end = ts("2024-01-30 03:00:00")
    times = ["00:00:01", "00:00:02", "00:00:31", "00:01:01", "00:01:50", "00:02:05", "00:40:00", "02:59:50", "03:00:00"]
    rows = [(series, "i", "/", "GET", 200, ts(f"2024-01-30 {t}")) for series, first in (("a", 0), ("b", 3), ("c", 8)) for t in times[first:]]
    log = spark.createDataFrame(rows, "job string, instance string, endpoint string, method string, status int, ts timestamp")
    samples = metrics.request_count_samples(log, origin=ORIGIN, end=end)
    runs = metrics.request_count_samples(log, origin=ORIGIN, end=end, runs=True)
    assert runs.count() == 13 and samples.count() == 720 + 716 + 1
    rates = [metrics.grid_counter_rate(df, labels=metrics.SERIES_LABELS).collect() for df in (samples, runs)]
    assert sorted(rates[0]) == sorted(rates[1]) and len(rates[0]) == samples.count() - 3
