"""Analytics jobs: top products from stored views, stored rollup parts and raw bodies."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide import session
from eventide.operators import ranking, rollups
from eventide.sources.tables import read_table

# Reporting instants of the ranking jobs over the stored tables.
DAILY_AS_OF = dt.datetime(2025, 6, 4)
PARTS_AS_OF = dt.datetime(2025, 6, 3, 20, 0, 30)


def top_products_job(
    spark: SparkSession, tables_dir: str, *, as_of=DAILY_AS_OF, period="24h", limit=20, metric="views"
) -> DataFrame:
    """Most viewed products over a trailing period, from the stored view rows."""
    session.configure(spark)
    views = read_table(spark, tables_dir, "view_events")
    return ranking.top_products_from_views(views, limit=limit, period=period, metric=metric, as_of=as_of)


def top_products_from_parts_job(
    spark: SparkSession, tables_dir: str, *, as_of=PARTS_AS_OF, period="1h", limit=20, metric="views"
) -> DataFrame:
    """Most viewed products over a trailing period, from the stored partial view rollup."""
    session.configure(spark)
    parts = read_table(spark, tables_dir, "view_minute_parts")
    return ranking.top_products(parts, limit=limit, period=period, metric=metric, as_of=as_of)


def top_products_every_period_job(spark: SparkSession, tables_dir: str, *, as_of=DAILY_AS_OF) -> DataFrame:
    """Top 20 products for every period from 1 h to 24 h, from the stored partial rollup."""
    session.configure(spark)
    parts = read_table(spark, tables_dir, "view_minute_parts")
    return ranking.top_products_every_period(parts, as_of=as_of)


def top_products_approx_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most viewed products over the whole view table with counts within 0.1 % of all rows."""
    session.configure(spark)
    return ranking.top_products_approx(read_table(spark, tables_dir, "view_events"), limit=20, error=0.001)


def validate_product_queries_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict of every stored top-products request."""
    session.configure(spark)
    checked = ranking.validate_product_queries(read_table(spark, tables_dir, "product_queries"))
    return checked.select("request_id", "valid", "error")


def answer_product_queries_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranked answer rows of every valid stored request, against the stored rollup."""
    session.configure(spark)
    return ranking.answer_product_queries(
        read_table(spark, tables_dir, "product_queries"), read_table(spark, tables_dir, "view_minute_parts")
    )


def top_products_json_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The JSON response body of every valid stored request."""
    session.configure(spark)
    queries = read_table(spark, tables_dir, "product_queries")
    answers = ranking.answer_product_queries(queries, read_table(spark, tables_dir, "view_minute_parts"))
    valid = ranking.validate_product_queries(queries).where("valid")
    return ranking.render_top_products_json(valid, answers)


def end_to_end_top_products_job(
    spark: SparkSession, tables_dir: str, *, as_of=DAILY_AS_OF, period="24h", limit=20
) -> DataFrame:
    """From raw JSON bodies to ranked products: validate, store views, keep the rollup, rank.

    Accepted views go to the day-partitioned view table, refused bodies to a
    quarantine folder, and the per-minute view rollup is stored beside them;
    the ranking reads the stored rollup.
    """
    from eventide.plans.ingest import ingest_json_events

    session.configure(spark)
    session.shared_root(spark)
    root = session.fresh_dir(spark, "end-to-end")
    bodies = read_table(spark, tables_dir, "event_bodies")
    stored, _ = ingest_json_events(spark, bodies, root)
    views = stored.where(F.col("kind") == "view")
    rollup_path = os.path.join(root, "views_per_minute")
    spark.conf.set("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
    rollups.views_per_minute(views).write.parquet(rollup_path)
    rollup = spark.read.schema("minute timestamp, product_id string, views bigint").parquet(rollup_path)
    return ranking.top_products(rollup, limit=limit, period=period, metric="views", as_of=as_of)


# Reference SQL (DuckDB) over the stored tables, used to cross-check the jobs.
_RANKED_SQL = """
SELECT CAST(row_number() OVER (ORDER BY count DESC, product_id) AS INTEGER) AS rank, product_id, count
FROM ({counts}) ORDER BY count DESC, product_id LIMIT 20
"""

TOP_PRODUCTS_SQL = _RANKED_SQL.format(
    counts="""SELECT product_id, count(*) AS count FROM view_events
    WHERE date_trunc('minute', "timestamp") >= TIMESTAMP '2025-06-03 00:00:00' GROUP BY 1"""
)

TOP_PRODUCTS_FROM_PARTS_SQL = _RANKED_SQL.format(
    counts="""SELECT product_id, CAST(sum(views) AS BIGINT) AS count FROM view_minute_parts
    WHERE minute >= TIMESTAMP '2025-06-03 19:00:30' GROUP BY 1"""
)

TOP_PRODUCTS_EVERY_PERIOD_SQL = """
WITH counts AS (
  SELECT h, product_id, CAST(sum(views) AS BIGINT) AS count
  FROM view_minute_parts, range(1, 25) AS t(h)
  WHERE minute >= TIMESTAMP '2025-06-04 00:00:00' - h * INTERVAL 1 HOUR
  GROUP BY 1, 2),
ranked AS (
  SELECT h, product_id, count,
         CAST(row_number() OVER (PARTITION BY h ORDER BY count DESC, product_id) AS INTEGER) AS rank
  FROM counts)
SELECT CAST(h AS VARCHAR) || 'h' AS period, rank, product_id, count FROM ranked WHERE rank <= 20
"""

VALIDATE_PRODUCT_QUERIES_SQL = """
WITH p AS (
  SELECT request_id, requested_at, limit_param, period, metric,
    CASE WHEN regexp_full_match(coalesce(limit_param, ''), '\\+?[0-9]+')
              AND TRY_CAST(regexp_replace(limit_param, '^\\+?0*', '') AS HUGEINT) BETWEEN 1 AND 100
         THEN NULL ELSE 'invalid_limit' END AS limit_err,
    CASE WHEN metric IS NOT NULL AND metric = 'views' THEN NULL ELSE 'unknown_metric' END AS metric_err,
    CASE WHEN period IS NULL OR NOT ends_with(period, 'h')
              OR NOT regexp_full_match(period[1:-2], '\\+?[0-9]+')
         THEN 'invalid_format'
         WHEN length(regexp_replace(period[1:-2], '^\\+?0*', '')) > 12
              OR coalesce(TRY_CAST(regexp_replace(period[1:-2], '^\\+?0*', '') AS HUGEINT), 0) NOT BETWEEN 1 AND 24
         THEN 'out_of_range' END AS period_err
  FROM product_queries)
SELECT request_id,
  limit_err IS NULL AND metric_err IS NULL AND period_err IS NULL AS valid,
  CASE WHEN limit_err IS NULL AND metric_err IS NULL THEN period_err
       ELSE concat_ws('; ', limit_err, metric_err, CASE WHEN period_err IS NOT NULL THEN 'period ' || period_err END)
  END AS error
FROM p
"""

ANSWER_PRODUCT_QUERIES_SQL = f"""
WITH v AS ({VALIDATE_PRODUCT_QUERIES_SQL}),
q AS (
  SELECT p.request_id,
         CAST(regexp_replace(p.limit_param, '^\\+?0*', '') AS INTEGER) AS n,
         date_trunc('second', p.requested_at)
           - CAST(regexp_replace(p.period[1:-2], '^\\+?0*', '') AS INTEGER) * INTERVAL 1 HOUR AS cutoff
  FROM product_queries p JOIN v USING (request_id) WHERE v.valid),
counts AS (
  SELECT q.request_id, q.n, r.product_id, CAST(sum(r.views) AS BIGINT) AS count
  FROM q JOIN view_minute_parts r ON r.minute >= q.cutoff
  GROUP BY 1, 2, 3),
ranked AS (
  SELECT request_id, n, product_id, count,
         CAST(row_number() OVER (PARTITION BY request_id ORDER BY count DESC, product_id) AS INTEGER) AS rank
  FROM counts)
SELECT request_id, rank, product_id, count FROM ranked WHERE rank <= n
"""
