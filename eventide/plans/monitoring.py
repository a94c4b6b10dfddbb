"""Monitoring jobs: request-log counters, counter rates, latency quantiles and panels.

Grid instants are ``SPAN_START + k * 15 s``; counters sampled from the request
log run through ``SPAN_END``. The five dashboard panels are the request rate
and the 95th-percentile latency of both APIs and the consumer's throughput.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide import session
from eventide.operators import metrics
from eventide.sources.tables import read_table

# Start and end of the monitored span; grid instants are SPAN_START + k * 15 s.
SPAN_START = dt.datetime(2025, 6, 2)
SPAN_END = dt.datetime(2025, 6, 4)

REQUESTS_TOTAL = "api_http_requests_total"
DURATION_BUCKET = "api_http_requests_duration_seconds_bucket"
PROCESSED_TOTAL = "views_processed_total"
PANEL_LABELS = ("instance", "endpoint", "method", "status")


def _requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    session.configure(spark)
    return read_table(spark, tables_dir, "request_log")


def _samples(spark: SparkSession, tables_dir: str, metric: str, job: str | None = None) -> DataFrame:
    session.configure(spark)
    df = read_table(spark, tables_dir, "metric_samples").where(F.col("metric") == metric)
    return df.where(F.col("job") == job) if job else df


def request_count_samples_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cumulative request counters per series every 15 s, from the request log."""
    return metrics.request_count_samples(_requests(spark, tables_dir), origin=SPAN_START, end=SPAN_END)


def latency_bucket_samples_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cumulative latency histogram buckets per series every 15 s, from the request log."""
    return metrics.latency_bucket_samples(_requests(spark, tables_dir), origin=SPAN_START, end=SPAN_END)


def request_rates(samples: DataFrame) -> DataFrame:
    """Per-second rate of each request counter series over one minute, every 15 s."""
    return metrics.counter_rate(samples, labels=metrics.SERIES_LABELS, origin=SPAN_START, range_s=60)


def latency_p95(bucket_samples: DataFrame) -> DataFrame:
    """p95 request time per job and endpoint from 5-minute bucket rates, every 15 s."""
    rates = metrics.counter_rate(
        bucket_samples, labels=metrics.SERIES_LABELS + ("le",), origin=SPAN_START, range_s=300
    )
    return metrics.histogram_quantile(rates, by=("job", "endpoint"), q=0.95)


def counter_rate_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-second request rate of every request counter series over 1 minute."""
    return request_rates(_samples(spark, tables_dir, REQUESTS_TOTAL))


def latency_quantile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Interpolated p95 request time per job and endpoint from 5-minute bucket rates."""
    return latency_p95(_samples(spark, tables_dir, DURATION_BUCKET))


def processed_rate_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows stored per second per worker and kind over 1 minute, from the write log."""
    session.configure(spark)
    return metrics.processed_rate(read_table(spark, tables_dir, "write_log"), origin=SPAN_START)


def ingestion_request_rate_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Panel: ingestion API requests per second, one series per label set."""
    return request_rates(_samples(spark, tables_dir, REQUESTS_TOTAL, "ingestion-api")).select(
        *PANEL_LABELS, "ts", "rate"
    )


def analytics_request_rate_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Panel: analytics API requests per second, one series per label set."""
    return request_rates(_samples(spark, tables_dir, REQUESTS_TOTAL, "analytics-api")).select(
        *PANEL_LABELS, "ts", "rate"
    )


def ingestion_latency_p95_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Panel: ingestion API p95 request time per endpoint."""
    return latency_p95(_samples(spark, tables_dir, DURATION_BUCKET, "ingestion-api")).select(
        "endpoint", "ts", "seconds"
    )


def analytics_latency_p95_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Panel: analytics API p95 request time per endpoint."""
    return latency_p95(_samples(spark, tables_dir, DURATION_BUCKET, "analytics-api")).select(
        "endpoint", "ts", "seconds"
    )


def worker_processed_rate_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Panel: rows stored per second by each consumer instance, from its scraped counter."""
    samples = _samples(spark, tables_dir, PROCESSED_TOTAL)
    return metrics.counter_rate(samples, labels=("job", "instance"), origin=SPAN_START, range_s=60)


def dashboard_panels_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All five panels in one frame, tagged by ``panel``.

    The two request-rate panels share one rate computation and the two p95
    panels share one quantile computation; the job then splits them by job.
    """
    session.configure(spark)
    samples = read_table(spark, tables_dir, "metric_samples")
    apis = ("ingestion-api", "analytics-api")
    rates = request_rates(samples.where((F.col("metric") == REQUESTS_TOTAL) & F.col("job").isin(*apis)))
    p95 = latency_p95(samples.where((F.col("metric") == DURATION_BUCKET) & F.col("job").isin(*apis)))
    worker = metrics.counter_rate(
        samples.where(F.col("metric") == PROCESSED_TOTAL), labels=("job", "instance"), origin=SPAN_START, range_s=60
    )
    prefix = F.when(F.col("job") == "ingestion-api", F.lit("ingestion")).otherwise(F.lit("analytics"))
    null_s, null_i = F.lit(None).cast("string"), F.lit(None).cast("int")
    rate_rows = rates.select(
        F.concat(prefix, F.lit("_rate")).alias("panel"), "instance", "endpoint", "method", "status", "ts",
        F.col("rate").alias("value"),
    )
    p95_rows = p95.select(
        F.concat(prefix, F.lit("_p95")).alias("panel"), null_s.alias("instance"), "endpoint",
        null_s.alias("method"), null_i.alias("status"), "ts", F.col("seconds").alias("value"),
    )
    worker_rows = worker.select(
        F.lit("worker_processed").alias("panel"), "instance", null_s.alias("endpoint"), null_s.alias("method"),
        null_i.alias("status"), "ts", F.col("rate").alias("value"),
    )
    return rate_rows.unionByName(p95_rows).unionByName(worker_rows)


def request_log_dashboard_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """From the raw request log: counters every 15 s, then per-series rates over 1 minute.

    The counters have a sample at every instant, so the rate uses a sliding
    window over the last four samples; no extra shuffle follows the counters.
    Runs of equal samples stay one row until they have their rate.
    """
    counters = metrics.request_count_samples(_requests(spark, tables_dir), origin=SPAN_START, end=SPAN_END, runs=True)
    return metrics.grid_counter_rate(counters, labels=metrics.SERIES_LABELS, range_s=60)


def request_latency_p95_approx_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate p95 request time per job, endpoint and 5-minute window from raw durations."""
    return metrics.latency_p95_by_window(_requests(spark, tables_dir), origin=SPAN_START)


# Reference SQL (DuckDB) over the stored tables, used to cross-check the jobs.
# Grid instants are TIMESTAMP '2025-06-02' + k * 15 s with k = 0 .. 11520.
_ORIGIN_US = "epoch_us(TIMESTAMP '2025-06-02 00:00:00')"
_LABELS = "job, instance, endpoint, method, status"

REQUEST_COUNT_SAMPLES_SQL = f"""
WITH r AS (
  SELECT {_LABELS}, CAST(ceil((epoch_us(ts) - {_ORIGIN_US}) / 15000000.0) AS BIGINT) AS k FROM request_log),
series AS (SELECT {_LABELS}, min(k) AS k0 FROM r GROUP BY ALL HAVING min(k) <= 11520),
grid AS (SELECT {_LABELS}, unnest(generate_series(k0, 11520)) AS k FROM series),
counts AS (SELECT {_LABELS}, k, count(*) AS n FROM r GROUP BY ALL)
SELECT {_LABELS}, TIMESTAMP '2025-06-02 00:00:00' + k * INTERVAL 15 SECOND AS ts,
  CAST(sum(coalesce(n, 0)) OVER (PARTITION BY {_LABELS} ORDER BY k) AS DOUBLE) AS value
FROM grid LEFT JOIN counts USING ({_LABELS}, k)
"""


def _rate_sql(samples: str, labels: str, range_s: int) -> str:
    """Reset-aware extrapolated rate of the counter series in ``samples`` (DuckDB)."""
    r_us = range_s * 1_000_000
    return f"""
WITH s AS (SELECT DISTINCT {labels}, ts, value FROM ({samples})),
p AS (
  SELECT *, epoch_us(ts) AS us,
    lag(epoch_us(ts)) OVER (PARTITION BY {labels} ORDER BY ts) AS prev_us,
    lag(value) OVER (PARTITION BY {labels} ORDER BY ts) AS prev_value
  FROM s),
e AS (
  SELECT *, unnest(generate_series(
      CAST(ceil((us - {_ORIGIN_US}) / 15000000.0) AS BIGINT),
      CAST(ceil((us + {r_us} - {_ORIGIN_US}) / 15000000.0) AS BIGINT) - 1)) AS k
  FROM p),
g AS (
  SELECT {labels}, k, count(*) AS n, min(us) / 1e6 AS f_s, max(us) / 1e6 AS l_s,
    arg_min(value, us) AS fv, arg_max(value, us) AS lv,
    sum(CASE WHEN prev_us > {_ORIGIN_US} + k * 15000000 - {r_us} AND value < prev_value
             THEN prev_value ELSE 0 END) AS resets,
    ({_ORIGIN_US} + k * 15000000) / 1e6 AS t_s
  FROM e GROUP BY ALL HAVING count(*) >= 2),
x AS (
  SELECT *, lv - fv + resets AS inc, l_s - f_s AS span, (l_s - f_s) / (n - 1) AS avg_gap,
    f_s - (t_s - {range_s}) AS head0, t_s - l_s AS tail0
  FROM g),
y AS (
  SELECT *,
    CASE WHEN head0 >= 1.1 * avg_gap THEN avg_gap / 2 ELSE head0 END AS head1,
    CASE WHEN tail0 >= 1.1 * avg_gap THEN avg_gap / 2 ELSE tail0 END AS tail1
  FROM x)
SELECT {labels}, TIMESTAMP '2025-06-02 00:00:00' + k * INTERVAL 15 SECOND AS ts,
  inc * (span + CASE WHEN inc > 0 THEN least(head1, span * fv / inc) ELSE head1 END + tail1)
      / span / {range_s} AS rate
FROM y
"""


COUNTER_RATE_SQL = _rate_sql(
    f"SELECT {_LABELS}, ts, value FROM metric_samples WHERE metric = 'api_http_requests_total'", _LABELS, 60
)

WORKER_PROCESSED_RATE_SQL = _rate_sql(
    "SELECT job, instance, ts, value FROM metric_samples WHERE metric = 'views_processed_total'", "job, instance", 60
)


def _api_rate_sql(job: str) -> str:
    return f"SELECT instance, endpoint, method, status, ts, rate FROM ({COUNTER_RATE_SQL}) WHERE job = '{job}'"


INGESTION_REQUEST_RATE_SQL = _api_rate_sql("ingestion-api")
ANALYTICS_REQUEST_RATE_SQL = _api_rate_sql("analytics-api")

_BUCKET_RATES_SQL = _rate_sql(
    f"SELECT {_LABELS}, le, ts, value FROM metric_samples WHERE metric = 'api_http_requests_duration_seconds_bucket'",
    _LABELS + ", le",
    300,
)

LATENCY_QUANTILE_SQL = f"""
WITH b AS (SELECT job, endpoint, ts, le, sum(rate) AS rate FROM ({_BUCKET_RATES_SQL}) GROUP BY ALL),
m AS (
  SELECT *, max(rate) OVER (PARTITION BY job, endpoint, ts ORDER BY le ROWS UNBOUNDED PRECEDING) AS c
  FROM b),
l AS (
  SELECT *, lag(le) OVER w AS lo, lag(c) OVER w AS below
  FROM m WINDOW w AS (PARTITION BY job, endpoint, ts ORDER BY le)),
t AS (
  SELECT job, endpoint, ts, max(CASE WHEN isinf(le) THEN c END) AS total,
    max(CASE WHEN NOT isinf(le) THEN le END) AS top_finite
  FROM m GROUP BY ALL),
first_le AS (
  SELECT l.job, l.endpoint, l.ts, min(l.le) AS le
  FROM l JOIN t USING (job, endpoint, ts)
  WHERE t.total > 0 AND l.c >= 0.95 * t.total GROUP BY ALL),
h AS (SELECT l.* FROM l JOIN first_le USING (job, endpoint, ts, le))
SELECT t.job, t.endpoint, t.ts,
  CASE WHEN t.total IS NULL OR t.total <= 0 THEN NULL
       WHEN isinf(h.le) THEN t.top_finite
       ELSE coalesce(h.lo, 0) + (h.le - coalesce(h.lo, 0)) * (0.95 * t.total - coalesce(h.below, 0))
            / (h.c - coalesce(h.below, 0)) END AS seconds
FROM t LEFT JOIN h USING (job, endpoint, ts)
"""


def _api_p95_sql(job: str) -> str:
    return f"SELECT endpoint, ts, seconds FROM ({LATENCY_QUANTILE_SQL}) WHERE job = '{job}'"


INGESTION_LATENCY_P95_SQL = _api_p95_sql("ingestion-api")
ANALYTICS_LATENCY_P95_SQL = _api_p95_sql("analytics-api")

PROCESSED_RATE_SQL = f"""
WITH b AS (
  SELECT worker, kind, batch_id, min(epoch_us(ts)) AS us, arg_min(written, ts) AS written
  FROM write_log GROUP BY ALL),
e AS (
  SELECT *, unnest(generate_series(
      CAST(ceil((us - {_ORIGIN_US}) / 15000000.0) AS BIGINT),
      CAST(ceil((us + 60000000 - {_ORIGIN_US}) / 15000000.0) AS BIGINT) - 1)) AS k
  FROM b)
SELECT worker, kind, TIMESTAMP '2025-06-02 00:00:00' + k * INTERVAL 15 SECOND AS ts, sum(written) / 60.0 AS rate
FROM e GROUP BY ALL
"""

REQUEST_LOG_DASHBOARD_SQL = f"""
SELECT * FROM ({_rate_sql(f"SELECT {_LABELS}, ts, value FROM ({REQUEST_COUNT_SAMPLES_SQL})", _LABELS, 60)})
WHERE ts <= TIMESTAMP '2025-06-04 00:00:00'
"""

DASHBOARD_PANELS_SQL = f"""
SELECT CASE WHEN job = 'ingestion-api' THEN 'ingestion_rate' ELSE 'analytics_rate' END AS panel,
  instance, endpoint, method, status, ts, rate AS value
FROM ({COUNTER_RATE_SQL}) WHERE job IN ('ingestion-api', 'analytics-api')
UNION ALL
SELECT CASE WHEN job = 'ingestion-api' THEN 'ingestion_p95' ELSE 'analytics_p95' END,
  NULL, endpoint, NULL, NULL, ts, seconds
FROM ({LATENCY_QUANTILE_SQL}) WHERE job IN ('ingestion-api', 'analytics-api')
UNION ALL
SELECT 'worker_processed', instance, NULL, NULL, NULL, ts, rate FROM ({WORKER_PROCESSED_RATE_SQL})
"""
