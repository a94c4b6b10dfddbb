"""Rollup jobs over the stored event tables and the stored partial view rollup."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from eventide import session
from eventide.operators import rollups
from eventide.sources.tables import read_table


def views_per_minute_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Views per minute and product over the whole stored view table."""
    session.configure(spark)
    return rollups.views_per_minute(read_table(spark, tables_dir, "view_events"))


def revenue_by_minute_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue in cents per minute over the whole stored purchase table."""
    session.configure(spark)
    return rollups.revenue_by_minute(read_table(spark, tables_dir, "purchase_events"))


def clicks_per_minute_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks per minute (purchases 0): the click half of the conversions rollup."""
    session.configure(spark)
    return rollups.clicks_per_minute(read_table(spark, tables_dir, "click_events"))


def purchases_per_minute_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchase rows per minute (clicks 0): the purchase half of the conversions rollup."""
    session.configure(spark)
    return rollups.purchases_per_minute(read_table(spark, tables_dir, "purchase_events"))


def conversions_per_minute_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks and purchases per minute side by side, 0 for a side without rows."""
    session.configure(spark)
    return rollups.conversions_per_minute(
        read_table(spark, tables_dir, "click_events"), read_table(spark, tables_dir, "purchase_events")
    )


def merge_view_parts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per (minute, product) of the stored partial view rollup."""
    session.configure(spark)
    parts = read_table(spark, tables_dir, "view_minute_parts")
    return rollups.merge_rollup(parts, ["minute", "product_id"], ["views"])


# The reporting instant of the maintenance jobs: the end of the stored span.
MAINTENANCE_AS_OF = dt.datetime(2025, 6, 4)


def expire_rollup_job(spark: SparkSession, tables_dir: str, as_of=MAINTENANCE_AS_OF) -> DataFrame:
    """Stored partial rows whose bucket is within the 24-hour lifetime at ``as_of``."""
    session.configure(spark)
    return rollups.expire_rollup(read_table(spark, tables_dir, "view_minute_parts"), as_of)


# Instant and period of the trailing-window example over the stored parts.
TRAILING_AS_OF = dt.datetime(2025, 6, 3, 12, 0, 30)


def trailing_period_job(
    spark: SparkSession, tables_dir: str, as_of=TRAILING_AS_OF, period: str = "1h"
) -> DataFrame:
    """Stored partial rows whose bucket starts at or after ``as_of - period``."""
    from eventide.functions.params import check_period

    session.configure(spark)
    return rollups.trailing_period(read_table(spark, tables_dir, "view_minute_parts"), check_period(period), as_of)


# Reference SQL (DuckDB) over the stored tables, used to cross-check the jobs.
VIEWS_PER_MINUTE_SQL = """
SELECT date_trunc('minute', "timestamp") AS minute, product_id, count(*) AS views
FROM view_events GROUP BY 1, 2
"""

REVENUE_BY_MINUTE_SQL = """
SELECT date_trunc('minute', "timestamp") AS minute,
       CAST(sum(CAST(quantity AS HUGEINT) * price_cents) AS DECIMAL(38, 0)) AS revenue_cents
FROM purchase_events GROUP BY 1
HAVING sum(CAST(quantity AS HUGEINT) * price_cents) <> 0
"""

CLICKS_PER_MINUTE_SQL = """
SELECT date_trunc('minute', "timestamp") AS minute, count(*) AS clicks, CAST(0 AS BIGINT) AS purchases
FROM click_events GROUP BY 1
"""

PURCHASES_PER_MINUTE_SQL = """
SELECT date_trunc('minute', "timestamp") AS minute, CAST(0 AS BIGINT) AS clicks, count(*) AS purchases
FROM purchase_events GROUP BY 1
"""

CONVERSIONS_PER_MINUTE_SQL = f"""
SELECT minute, CAST(sum(clicks) AS BIGINT) AS clicks, CAST(sum(purchases) AS BIGINT) AS purchases
FROM ({CLICKS_PER_MINUTE_SQL} UNION ALL {PURCHASES_PER_MINUTE_SQL}) GROUP BY 1
"""

MERGE_VIEW_PARTS_SQL = """
SELECT minute, product_id, CAST(sum(views) AS BIGINT) AS views
FROM view_minute_parts GROUP BY 1, 2 HAVING sum(views) <> 0
"""

EXPIRE_ROLLUP_SQL = """
SELECT part_id, minute, product_id, views FROM view_minute_parts
WHERE minute >= TIMESTAMP '2025-06-03 00:00:00'
"""

COMPACT_VIEW_PARTS_SQL = """
SELECT minute, product_id, CAST(sum(views) AS BIGINT) AS views
FROM view_minute_parts WHERE minute >= TIMESTAMP '2025-06-03 00:00:00'
GROUP BY 1, 2 HAVING sum(views) <> 0
"""

TRAILING_PERIOD_SQL = """
SELECT part_id, minute, product_id, views FROM view_minute_parts
WHERE minute >= TIMESTAMP '2025-06-03 11:00:30'
"""
