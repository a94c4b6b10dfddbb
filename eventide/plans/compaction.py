"""Rollup compaction: merge partial rows, drop expired buckets, publish a new base.

A rollup store is a folder of immutable base versions ``base/v=N``. A
compaction writes version ``N+1`` in full and only then marks it complete
(Spark's ``_SUCCESS`` file); readers take the newest complete version, so
they see either the previous base or the new one, never a mix.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from eventide import session
from eventide.operators import rollups
from eventide.plans.rollup_jobs import MAINTENANCE_AS_OF
from eventide.sources.files import file_system
from eventide.sources.tables import read_table

ROLLUP_SCHEMA = "minute timestamp, product_id string, views bigint"


def _versions(spark: SparkSession, store: str, folder: str, prefix: str) -> list[tuple[int, str, bool]]:
    """``(number, folder name, complete)`` of every ``<prefix>N-<attempt>`` folder."""
    fs, base = file_system(spark, os.path.join(store, folder))
    if not fs.exists(base):
        return []
    out = []
    for status in fs.listStatus(base):
        name = status.getPath().getName()
        if name.startswith(prefix):
            number = int(name[len(prefix):].split("-")[0])
            out.append((number, name, fs.exists(status.getPath().suffix("/_SUCCESS"))))
    return sorted(out)


def complete_versions(spark: SparkSession, store: str, *, folder: str = "base", prefix: str = "v=") -> list[int]:
    """Numbers of the versions under ``store/<folder>`` whose write has completed (``_SUCCESS`` present)."""
    return [n for n, _, done in _versions(spark, store, folder, prefix) if done]


def version_path(spark: SparkSession, store: str, number: int, *, folder: str = "base", prefix: str = "v=") -> str:
    """Folder of a complete version (any complete attempt; they hold the same rows)."""
    names = [name for n, name, done in _versions(spark, store, folder, prefix) if done and n == number]
    return os.path.join(store, folder, names[-1])


def new_version_path(store: str, number: int, *, folder: str = "base", prefix: str = "v=") -> str:
    """A fresh folder for an attempt at version ``number``; earlier attempts are never overwritten."""
    return os.path.join(store, folder, f"{prefix}{number}-{uuid.uuid4().hex[:12]}")


def current_rollup(spark: SparkSession, store: str) -> DataFrame:
    """The newest complete base version of the store."""
    versions = complete_versions(spark, store)
    if not versions:
        return spark.createDataFrame([], ROLLUP_SCHEMA)
    return spark.read.schema(ROLLUP_SCHEMA).parquet(version_path(spark, store, versions[-1]))


def compact_rollup(
    parts: DataFrame, store: str, *, as_of, ttl: dt.timedelta = rollups.DEFAULT_TTL
) -> int:
    """Write the merged, unexpired rollup as the store's next base version; returns it.

    Merging is a partial aggregate then one shuffle on ``(minute,
    product_id)``; output files are sorted by minute so time-range reads
    skip row groups.
    """
    spark = parts.sparkSession
    versions = complete_versions(spark, store)
    version = (versions[-1] + 1) if versions else 1
    merged = rollups.merge_rollup(rollups.expire_rollup(parts, as_of, ttl), ["minute", "product_id"], ["views"])
    spark.conf.set("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
    merged.sortWithinPartitions("minute", "product_id").write.parquet(new_version_path(store, version))
    return version


def compact_view_parts_job(spark: SparkSession, tables_dir: str, *, as_of=MAINTENANCE_AS_OF) -> DataFrame:
    """Compact the stored partial view rollup into a new base and return the base."""
    session.configure(spark)
    store = session.fresh_dir(spark, "view-rollup")
    compact_rollup(read_table(spark, tables_dir, "view_minute_parts"), store, as_of=as_of)
    return current_rollup(spark, store)
