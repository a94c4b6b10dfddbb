"""What sessions do with products: funnels, credited revenue and products viewed together.

Sessions and products without an id (the nil UUID) say nothing here and are left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide import session
from eventide.functions.ids import NIL_UUID
from eventide.sources.tables import read_table


def _known(events: DataFrame) -> DataFrame:
    return events.where((F.col("session_id") != NIL_UUID) & (F.col("product_id") != NIL_UUID))


def product_conversion_funnel(clicks: DataFrame, views: DataFrame, purchases: DataFrame) -> DataFrame:
    """Per product: sessions that clicked, viewed and purchased it, and that purchased it after a click or view."""
    steps = [("clicked", clicks), ("viewed", views), ("purchased", purchases)]
    times = [
        _known(events).select("product_id", "session_id", *[F.when(F.lit(name == s), F.col("timestamp")).alias(s) for s, _ in steps])
        for name, events in steps
    ]
    sessions = (
        times[0].unionByName(times[1]).unionByName(times[2])
        .groupBy("product_id", "session_id")
        .agg(F.min("clicked").alias("clicked"), F.min("viewed").alias("viewed"), F.max("purchased").alias("purchased"))
    )
    converted = F.col("purchased") >= F.least("clicked", "viewed")
    return sessions.groupBy("product_id").agg(
        *[F.count(s).alias(s) for s, _ in steps], F.count_if(converted).alias("converted")
    )


def revenue_by_referrer(purchases: DataFrame, views: DataFrame) -> DataFrame:
    """Purchases and revenue per referrer of the session's last view up to the purchase; null without one."""
    seen = (
        views.where(F.col("session_id") != NIL_UUID)
        .groupBy("session_id", "timestamp")
        .agg(F.min("referrer").alias("referrer"))
        .withColumn("revenue", F.lit(None).cast("decimal(38,0)"))
    )
    revenue = F.col("quantity").cast("decimal(19,0)") * F.col("price_cents").cast("decimal(19,0)")
    bought = purchases.select("session_id", "timestamp", F.lit(None).cast("string").alias("referrer"), revenue.cast("decimal(38,0)").alias("revenue"))
    # Views come before purchases of the same time, as their revenue is null.
    so_far = Window.partitionBy("session_id").orderBy("timestamp", F.asc_nulls_first("revenue"))
    in_session = bought.where(F.col("session_id") != NIL_UUID).unionByName(seen)
    credited = in_session.withColumn("referrer", F.last("referrer", ignorenulls=True).over(so_far)).where("revenue is not null")
    return (
        credited.unionByName(bought.where(F.col("session_id") == NIL_UUID))
        .groupBy("referrer")
        .agg(F.count("*").alias("purchases"), F.sum("revenue").cast("decimal(38,0)").alias("revenue_cents"))
    )


def products_viewed_together(views: DataFrame) -> DataFrame:
    """Per pair of products: the sessions that viewed both."""
    seen = _known(views).select("session_id", "product_id").distinct()
    a, b = seen.withColumnRenamed("product_id", "product_a"), seen.withColumnRenamed("product_id", "product_b")
    pairs = a.join(b, "session_id").where("product_a < product_b")
    return pairs.groupBy("product_a", "product_b").agg(F.count("*").alias("sessions"))


def _events(spark: SparkSession, tables_dir: str, *kinds: str) -> list[DataFrame]:
    session.configure(spark)
    return [read_table(spark, tables_dir, f"{kind}_events") for kind in kinds]


def product_conversion_funnel_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many sessions take each product from click to purchase."""
    return product_conversion_funnel(*_events(spark, tables_dir, "click", "view", "purchase"))


def revenue_by_referrer_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which referrers bring revenue."""
    return revenue_by_referrer(*_events(spark, tables_dir, "purchase", "view"))


def products_viewed_together_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of products for "also viewed" lists."""
    return products_viewed_together(*_events(spark, tables_dir, "view"))


# Reference SQL (DuckDB) over the stored tables, used to cross-check the jobs.
PRODUCT_CONVERSION_FUNNEL_SQL = f"""
WITH e AS (
    SELECT product_id, session_id, "timestamp" AS t, 'c' AS k FROM click_events
    UNION ALL SELECT product_id, session_id, "timestamp", 'v' FROM view_events
    UNION ALL SELECT product_id, session_id, "timestamp", 'p' FROM purchase_events),
s AS (
    SELECT product_id, session_id, bool_or(k = 'c') AS c, bool_or(k = 'v') AS v, bool_or(k = 'p') AS p,
           max(t) FILTER (WHERE k = 'p') >= min(t) FILTER (WHERE k <> 'p') AS followed
    FROM e WHERE '{NIL_UUID}' NOT IN (product_id, session_id) GROUP BY ALL)
SELECT product_id, count(*) FILTER (WHERE c) AS clicked, count(*) FILTER (WHERE v) AS viewed,
       count(*) FILTER (WHERE p) AS purchased, count(*) FILTER (WHERE followed) AS converted
FROM s GROUP BY product_id
"""

REVENUE_BY_REFERRER_SQL = f"""
WITH v AS (
    SELECT session_id, "timestamp" AS t, min(referrer) AS referrer FROM view_events
    WHERE session_id <> '{NIL_UUID}' GROUP BY ALL)
SELECT v.referrer, count(*) AS purchases, CAST(sum(CAST(quantity AS HUGEINT) * price_cents) AS DECIMAL(38, 0)) AS revenue_cents
FROM purchase_events p ASOF LEFT JOIN v ON p.session_id = v.session_id AND p."timestamp" >= v.t
GROUP BY v.referrer
"""

PRODUCTS_VIEWED_TOGETHER_SQL = f"""
WITH s AS (SELECT DISTINCT session_id, product_id FROM view_events WHERE '{NIL_UUID}' NOT IN (product_id, session_id))
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS sessions
FROM s a JOIN s b ON a.session_id = b.session_id AND a.product_id < b.product_id GROUP BY ALL
"""
