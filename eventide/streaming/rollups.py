"""Streaming rollups and the live top-products ranking.

Rollup streams write one delta per micro-batch and merge the deltas on read;
this is the summing-table model, so any split of the input into batches, any
restart and any replay give the same merged rollup.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide import session
from eventide.functions.times import ceil_to_minute, to_datetime, ts_lit
from eventide.operators import ranking, rollups
from eventide.plans.compaction import complete_versions, new_version_path, version_path
from eventide.plans.rollup_jobs import MAINTENANCE_AS_OF
from eventide.streaming.common import compact_rollup_deltas, read_rollup, run_to_end, table_stream, write_delta

VIEWS_DELTA = T.StructType(
    [T.StructField("minute", T.TimestampType()), T.StructField("product_id", T.StringType()), T.StructField("views", T.LongType())]
)
REVENUE_DELTA = T.StructType(
    [T.StructField("minute", T.TimestampType()), T.StructField("revenue_cents", T.DecimalType(38, 0))]
)
CONVERSIONS_DELTA = T.StructType(
    [T.StructField("minute", T.TimestampType()), T.StructField("clicks", T.LongType()), T.StructField("purchases", T.LongType())]
)


def maintain_rollup(stream: DataFrame, rollup, folder: str, checkpoint: str) -> None:
    """Run ``rollup`` on every micro-batch of ``stream`` and keep its output as a delta."""
    writer = stream.writeStream.foreachBatch(lambda batch, batch_id: write_delta(rollup(batch), folder, batch_id))
    run_to_end(writer, checkpoint)


def merged_views(spark: SparkSession, folder: str) -> DataFrame:
    """The merged views-per-minute rollup kept in ``folder``."""
    return read_rollup(spark, folder, VIEWS_DELTA, ["minute", "product_id"], ["views"])


def stream_views_per_minute(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Views per minute and product, maintained while stored view rows stream in."""
    session.configure(spark)
    root = root or session.fresh_dir(spark, "stream-views")
    folder = os.path.join(root, "views_per_minute")
    maintain_rollup(
        table_stream(spark, tables_dir, "view_events"),
        rollups.views_per_minute,
        folder,
        os.path.join(root, "checkpoints", "views_per_minute"),
    )
    return merged_views(spark, folder)


def stream_revenue_by_minute(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Revenue in cents per minute, maintained while stored purchase rows stream in."""
    session.configure(spark)
    root = root or session.fresh_dir(spark, "stream-revenue")
    folder = os.path.join(root, "revenue_by_minute")
    maintain_rollup(
        table_stream(spark, tables_dir, "purchase_events"),
        rollups.revenue_by_minute,
        folder,
        os.path.join(root, "checkpoints", "revenue_by_minute"),
    )
    return read_rollup(spark, folder, REVENUE_DELTA, ["minute"], ["revenue_cents"])


def stream_conversions_per_minute(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Clicks and purchases per minute from two streams writing into one summed rollup.

    Each stream keeps its own checkpoint and its own delta folder (batch ids
    are per checkpoint); the rollup is the merge of both folders.
    """
    session.configure(spark)
    root = root or session.fresh_dir(spark, "stream-conversions")
    clicks_folder = os.path.join(root, "conversions_per_minute", "clicks")
    purchases_folder = os.path.join(root, "conversions_per_minute", "purchases")
    maintain_rollup(
        table_stream(spark, tables_dir, "click_events"),
        rollups.clicks_per_minute,
        clicks_folder,
        os.path.join(root, "checkpoints", "conversions_clicks"),
    )
    maintain_rollup(
        table_stream(spark, tables_dir, "purchase_events"),
        rollups.purchases_per_minute,
        purchases_folder,
        os.path.join(root, "checkpoints", "conversions_purchases"),
    )
    parts = read_rollup(spark, clicks_folder, CONVERSIONS_DELTA, ["minute"], ["clicks", "purchases"]).unionByName(
        read_rollup(spark, purchases_folder, CONVERSIONS_DELTA, ["minute"], ["clicks", "purchases"])
    )
    return rollups.merge_rollup(parts, ["minute"], ["clicks", "purchases"])


def maintain_rollup_store(
    spark: SparkSession, tables_dir: str, root: str | None = None, *, as_of=MAINTENANCE_AS_OF
) -> DataFrame:
    """Keep the three per-minute rollups from their streams and drop buckets past their lifetime.

    After the streams have caught up, each rollup's partial rows are merged
    into a new base without expired buckets. Readers see the old base or the
    new one. Without ``root`` the store starts empty; with one, the streams go
    on after their last batch. Returns the stored rollups, named in ``rollup``.
    """
    session.configure(spark)
    root = root or session.fresh_dir(spark, "rollup-store")
    stream_views_per_minute(spark, tables_dir, root)
    stream_revenue_by_minute(spark, tables_dir, root)
    stream_conversions_per_minute(spark, tables_dir, root)
    stores = [
        ("views_per_minute", "views_per_minute", VIEWS_DELTA),
        ("revenue_by_minute", "revenue_by_minute", REVENUE_DELTA),
        ("conversions_per_minute", "conversions_per_minute/clicks", CONVERSIONS_DELTA),
        ("conversions_per_minute", "conversions_per_minute/purchases", CONVERSIONS_DELTA),
    ]
    parts: dict[str, DataFrame] = {}
    for name, store, schema in stores:
        folder = os.path.join(root, store)
        keys = [c for c in ("minute", "product_id") if c in schema.fieldNames()]
        measures = [c for c in schema.fieldNames() if c not in keys]
        compact_rollup_deltas(spark, folder, schema, keys, measures, expire=lambda df: rollups.expire_rollup(df, as_of))
        kept = read_rollup(spark, folder, schema, keys, measures)
        parts[name] = rollups.merge_rollup(parts[name].unionByName(kept), keys, measures) if name in parts else kept
    columns = {f.name: f.dataType for schema in (VIEWS_DELTA, REVENUE_DELTA, CONVERSIONS_DELTA) for f in schema}
    named = [
        df.select(F.lit(name).alias("rollup"), *[(F.col(c) if c in df.columns else F.lit(None).cast(t)).alias(c) for c, t in columns.items()])
        for name, df in parts.items()
    ]
    return named[0].unionByName(named[1]).unionByName(named[2])


# Reporting instant of the live ranking.
LIVE_AS_OF = dt.datetime(2025, 6, 4)


def stream_top_products(
    spark: SparkSession,
    tables_dir: str,
    root: str | None = None,
    *,
    as_of=LIVE_AS_OF,
    period: str = "24h",
    limit: int = 20,
) -> DataFrame:
    """Top viewed products of the trailing period, refreshed after every micro-batch.

    Views in the period are counted per product by a stateful streaming
    aggregation (its state is one count per product, kept in the checkpoint);
    after each batch the complete counts are ranked into a new version, and
    readers take the newest complete one.
    """
    session.configure(spark)
    hours = ranking.check_request(limit, period, "views")
    root = root or session.fresh_dir(spark, "stream-top-products")
    first_minute = ceil_to_minute(to_datetime(as_of) - dt.timedelta(hours=hours))
    counts = (
        table_stream(spark, tables_dir, "view_events")
        .where(F.col("timestamp") >= ts_lit(first_minute))
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    def refresh(batch: DataFrame, batch_id: int) -> None:
        ranking.rank_counts(batch, limit).write.parquet(new_version_path(root, batch_id, folder="top_products"))

    writer = counts.writeStream.outputMode("complete").foreachBatch(refresh)
    run_to_end(writer, os.path.join(root, "checkpoints", "top_products"))
    newest = complete_versions(spark, root, folder="top_products")[-1]
    path = version_path(spark, root, newest, folder="top_products")
    return spark.read.schema("rank int, product_id string, count bigint").parquet(path)
