"""Sales reports over the stored purchase lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide import session
from eventide.functions.ids import NIL_UUID
from eventide.sources.tables import read_table


def daily_sales(purchases: DataFrame) -> DataFrame:
    """Orders, lines, units and revenue per UTC day and currency.

    A line that was sent again, equal in every column, counts once. Currencies
    are compared in upper case without outer spaces and never converted; orders without an id aren't counted.
    """
    whole = lambda c: F.col(c).cast("decimal(19,0)")
    lines = purchases.distinct().select(
        F.to_date("timestamp").alias("day"),
        F.upper(F.trim("currency")).alias("currency"),
        F.when(F.col("order_id") != NIL_UUID, F.col("order_id")).alias("order_id"),
        whole("quantity").alias("units"),
        (whole("quantity") * whole("price_cents")).alias("revenue_cents"),
    )
    # Summing by order first leaves the final aggregate one row per order, however many lines it has.
    orders = lines.groupBy("day", "currency", "order_id").agg(
        F.count("*").alias("lines"), F.sum("units").alias("units"), F.sum("revenue_cents").alias("revenue_cents")
    )
    return orders.groupBy("day", "currency").agg(
        F.count("order_id").alias("orders"),
        F.sum("lines").alias("lines"),
        F.sum("units").cast("decimal(38,0)").alias("units"),
        F.sum("revenue_cents").cast("decimal(38,0)").alias("revenue_cents"),
    )


def daily_sales_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily sales of all stored purchase lines."""
    session.configure(spark)
    return daily_sales(read_table(spark, tables_dir, "purchase_events"))


DAILY_SALES_SQL = """
SELECT CAST("timestamp" AS DATE) AS day, upper(trim(currency, ' ')) AS currency,
       count(DISTINCT order_id) FILTER (WHERE order_id <> '00000000-0000-0000-0000-000000000000') AS orders,
       count(*) AS lines, sum(quantity)::DECIMAL(38, 0) AS units,
       sum(quantity::HUGEINT * price_cents)::DECIMAL(38, 0) AS revenue_cents
FROM (SELECT DISTINCT * FROM purchase_events) GROUP BY ALL
"""
