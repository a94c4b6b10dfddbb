"""Stored tables: declared-schema reads and day-partitioned raw event tables.

Raw tables are Parquet folders partitioned by the UTC day (``day=yyyymmdd``)
and sorted inside each day by the kind's sort key, so time-range reads prune
whole days and skip row groups on ``timestamp``. Timestamps are written as
``TIMESTAMP_MICROS`` so row-group statistics are usable.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.functions.times import day_key, to_datetime, ts_lit
from eventide.schemas import TABLE_SCHEMAS, stored_event

# Sort key of each raw table inside a day.
SORT_KEYS = {
    "click": ("timestamp", "user_id"),
    "view": ("timestamp", "product_id"),
    "purchase": ("timestamp", "product_id"),
}
RAW_TABLE_NAMES = {"click": "clicks", "view": "views", "purchase": "purchases"}


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a given table with its declared schema (no inference)."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(tables_dir, name))


def since(df: DataFrame, start) -> DataFrame:
    """Rows with ``timestamp >= start``, also bounding ``day`` when the table is day-partitioned.

    Spark does not derive a partition filter from a filter on ``timestamp``,
    so the matching ``day`` bound is added to prune whole days.
    """
    cond = F.col("timestamp") >= ts_lit(start)
    if "day" in df.columns:
        cond = cond & (F.col("day") >= int(to_datetime(start).strftime("%Y%m%d")))
    return df.where(cond)


def read_view_range(views: DataFrame, start, stop) -> DataFrame:
    """Rows with ``start <= timestamp < stop``; the filter reaches the scan (and the day partitions)."""
    cond = (F.col("timestamp") >= ts_lit(start)) & (F.col("timestamp") < ts_lit(stop))
    if "day" in views.columns:
        lo, hi = (int(to_datetime(v).strftime("%Y%m%d")) for v in (start, stop))
        cond = cond & F.col("day").between(lo, hi)
    return views.where(cond)


def with_day(df: DataFrame) -> DataFrame:
    return df.withColumn("day", day_key(F.col("timestamp")))


def _writer_options(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")


def layout_by_day(df: DataFrame, kind: str) -> DataFrame:
    """Range-partition on ``(day, sort key)`` and sort within partitions.

    Ranges rather than hashing on ``day`` keep one busy day from landing on a
    single task; each task then writes sorted files for the days it holds.
    """
    keys = ("day",) + SORT_KEYS[kind]
    return df.repartitionByRange(*keys).sortWithinPartitions(*keys)


def write_events(df: DataFrame, kind: str, path: str, batch_id: int) -> None:
    """Append one batch of flat rows of a kind to a raw table partitioned by day and batch.

    Writing a batch again replaces its own rows and leaves other batches of
    the same days alone: the write uses dynamic partition overwrite.
    """
    _writer_options(df.sparkSession)
    laid_out = layout_by_day(with_day(df) if "day" not in df.columns else df, kind)
    (
        laid_out.withColumn("batch_id", F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("day", "batch_id")
        .parquet(path)
    )


# Types of the lineage columns raw tables may carry besides the event columns.
LINEAGE_COLUMNS = {
    "body_id": T.LongType(),
    "batch_id": T.LongType(),
    "topic": T.StringType(),
    "partition": T.IntegerType(),
    "offset": T.LongType(),
}


def read_events(spark: SparkSession, path: str, kind: str, *, extra: tuple[str, ...] = ()) -> DataFrame:
    """Read a raw table written by :func:`write_events` with its declared schema.

    ``extra`` names lineage columns (see ``LINEAGE_COLUMNS``) stored beside the
    event columns. The schema is given, so an empty table reads as no rows.
    """
    schema = T.StructType(
        list(stored_event(kind).fields)
        + [T.StructField(c, LINEAGE_COLUMNS[c]) for c in extra if c != "batch_id"]
        + [T.StructField("day", T.IntegerType()), T.StructField("batch_id", T.LongType())]
    )
    return spark.read.schema(schema).option("basePath", path).parquet(path)


def write_tables(rows: DataFrame, root: str, *, extra_partition: str | None = None, cluster: bool | None = None) -> None:
    """Write rows bound for several raw tables in one pass, one folder per table.

    ``rows`` carries ``table`` (the folder name, e.g. ``views``), ``day`` and
    the union of the tables' columns; reading a table's folder with its schema
    ignores the columns other tables use. Each task sorts its rows by table,
    day, time and the table's second sort key. With ``cluster``, rows are first
    range-partitioned by table, day and time, which gives few files per day
    and spreads a busy day over tasks. That is the default but for micro-batches
    (``extra_partition``), which are small and replace their own partitions
    when replayed; other rows are appended.
    """
    _writer_options(rows.sparkSession)
    second = F.when(F.col("table") == RAW_TABLE_NAMES["click"], F.col("user_id")).otherwise(F.col("product_id"))
    parts = ["table", "day"] + ([extra_partition] if extra_partition else [])
    if cluster if cluster is not None else not extra_partition:
        rows = rows.repartitionByRange("table", "day", "timestamp")
    writer = rows.sortWithinPartitions("table", "day", "timestamp", second).write.partitionBy(*parts)
    if extra_partition:
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    else:
        writer = writer.mode("append")
    writer.parquet(tables_root(root))


def tables_root(root: str) -> str:
    """Folder holding the ``table=<name>`` folders of a root."""
    return os.path.join(root, "tables")


def table_folder(root: str, table: str) -> str:
    """Folder of one table inside a root written by :func:`write_tables`."""
    return os.path.join(tables_root(root), f"table={table}")


def read_routed(spark: SparkSession, root: str, table: str, columns: T.StructType) -> DataFrame:
    """One table of a root written by :func:`write_tables`, with ``day`` and ``batch_id``.

    The whole root is read with a declared schema and pruned to the table's
    partition, so a table that received no rows reads as empty.
    """
    schema = T.StructType(
        list(columns.fields)
        + [
            T.StructField("table", T.StringType()),
            T.StructField("day", T.IntegerType()),
            T.StructField("batch_id", T.LongType()),
        ]
    )
    folder = tables_root(root)
    return spark.read.schema(schema).option("basePath", folder).parquet(folder).where(F.col("table") == table)


def read_routed_kinds(
    spark: SparkSession, root: str, *, extra: tuple[str, ...] = (), batch_id: int | None = None
) -> DataFrame:
    """All raw event tables of a root in one read: ``kind``, the flat columns and ``extra``.

    Routed rows carry every event column (NULL where their kind lacks it), so
    one scan pruned to the three event tables replaces a union of per-table
    reads.
    """
    from eventide.schemas import FLAT_COLUMNS

    columns = T.StructType(
        [T.StructField(n, t) for n, t in FLAT_COLUMNS]
        + [T.StructField(c, LINEAGE_COLUMNS[c]) for c in extra if c != "batch_id"]
    )
    kinds = {t: k for k, t in RAW_TABLE_NAMES.items()}
    schema = T.StructType(
        list(columns.fields)
        + [
            T.StructField("table", T.StringType()),
            T.StructField("day", T.IntegerType()),
            T.StructField("batch_id", T.LongType()),
        ]
    )
    folder = tables_root(root)
    paths = folder if batch_id is None else os.path.join(folder, "table=*", "day=*", f"batch_id={batch_id}")
    df = spark.read.schema(schema).option("basePath", folder).parquet(paths).where(F.col("table").isin(*kinds))
    kind = F.element_at(F.create_map(*[x for t, k in kinds.items() for x in (F.lit(t), F.lit(k))]), F.col("table"))
    return df.select(kind.alias("kind"), *[c.name for c in columns.fields], "batch_id")


def read_routed_events(spark: SparkSession, root: str, kind: str, *, extra: tuple[str, ...] = ()) -> DataFrame:
    """Raw events of one kind from a root written by :func:`write_tables`."""
    columns = T.StructType(list(stored_event(kind).fields) + [T.StructField(c, LINEAGE_COLUMNS[c]) for c in extra if c != "batch_id"])
    return read_routed(spark, root, RAW_TABLE_NAMES[kind], columns)
