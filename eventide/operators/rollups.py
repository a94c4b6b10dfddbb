"""Per-minute rollups and their maintenance.

A rollup is a set of additive partial rows keyed by minute (and product):
writers append partial rows, readers merge them with a ``groupBy().sum()``.
This is what lets late and out-of-order events count without a watermark:
each batch adds its own partial rows, and merging is associative.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.functions.times import minute_of, to_datetime, ts_lit

DEFAULT_TTL = dt.timedelta(hours=24)


def views_per_minute(views: DataFrame) -> DataFrame:
    """Count view rows (not users) per UTC minute and product."""
    return (
        views.groupBy(minute_of(F.col("timestamp")).alias("minute"), "product_id")
        .agg(F.count(F.lit(1)).alias("views"))
    )


def revenue_by_minute(purchases: DataFrame) -> DataFrame:
    """Sum ``quantity * price_cents`` per minute across all currencies.

    Products are exact in ``decimal(38,0)``, so sums past 2^63-1 do not
    overflow. Minutes whose sum is zero have no row.
    """
    revenue = F.col("quantity").cast("decimal(38,0)") * F.col("price_cents").cast("decimal(38,0)")
    return merge_rollup(
        purchases.select(minute_of(F.col("timestamp")).alias("minute"), revenue.alias("revenue_cents")),
        ["minute"],
        ["revenue_cents"],
    )


def clicks_per_minute(clicks: DataFrame) -> DataFrame:
    """Click half of the conversions rollup: clicks per minute, purchases 0."""
    return clicks.groupBy(minute_of(F.col("timestamp")).alias("minute")).agg(
        F.count(F.lit(1)).alias("clicks"), F.lit(0).cast("long").alias("purchases")
    )


def purchases_per_minute(purchases: DataFrame) -> DataFrame:
    """Purchase half of the conversions rollup: purchase rows per minute, clicks 0."""
    return purchases.groupBy(minute_of(F.col("timestamp")).alias("minute")).agg(
        F.lit(0).cast("long").alias("clicks"), F.count(F.lit(1)).alias("purchases")
    )


def conversions_per_minute(clicks: DataFrame, purchases: DataFrame) -> DataFrame:
    """Clicks and purchases per minute: both halves written into one summed rollup."""
    parts = clicks_per_minute(clicks).unionByName(purchases_per_minute(purchases))
    return merge_rollup(parts, ["minute"], ["clicks", "purchases"])


def merge_rollup(partials: DataFrame, keys: list[str], measures: list[str]) -> DataFrame:
    """Sum partial rows sharing a key; drop keys whose measures are all zero.

    Partial aggregation before the shuffle absorbs hot keys.
    """
    merged = partials.groupBy(*keys).agg(*[F.sum(m).alias(m) for m in measures])
    nonzero = F.lit(False)
    for m in measures:
        nonzero = nonzero | (F.col(m) != 0)
    types = {m: partials.schema[m].dataType for m in measures}
    return merged.where(nonzero).select(*keys, *[F.col(m).cast(types[m]).alias(m) for m in measures])


def trailing_period(rollup: DataFrame, hours: int, as_of) -> DataFrame:
    """Rows whose minute bucket starts at or after ``as_of - hours``.

    The cutoff is not aligned to minutes, and there is no upper bound.
    """
    cutoff = to_datetime(as_of) - dt.timedelta(hours=hours)
    return rollup.where(F.col("minute") >= ts_lit(cutoff))


def expire_rollup(rollup: DataFrame, as_of, ttl: dt.timedelta = DEFAULT_TTL) -> DataFrame:
    """Drop buckets older than the lifetime; the bucket exactly ``ttl`` old stays."""
    return rollup.where(F.col("minute") >= ts_lit(to_datetime(as_of) - ttl))
