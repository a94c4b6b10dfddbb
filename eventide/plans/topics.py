"""Topic jobs: publish accepted events as protobuf records and consume records into tables.

Producer side: JSON bodies -> validation -> protobuf records on the kind's
topic, round-robin over three partitions, written to a folder split by
topic and partition. Consumer side: records -> decode -> lenient flatten ->
day-partitioned raw tables, with undecodable records kept aside and the rows
stored per kind counted.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide import session
from eventide.operators import records, rollups, validation
from eventide.plans.ingest import read_quarantine, write_quarantine
from eventide.functions.times import day_key
from eventide.schemas import FLAT_COLUMN_NAMES, FLAT_COLUMNS
from eventide.sources.topics import publish_records
from eventide.sources.tables import RAW_TABLE_NAMES, read_routed, read_routed_kinds, read_table, write_tables

RECORD_COLUMNS = ("topic", "partition", "offset")


def _topic_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    session.configure(spark)
    return read_table(spark, tables_dir, "topic_records")


def encode_records_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted bodies as keyed protobuf records ``(body_id, topic, key, value, timestamp)``."""
    session.configure(spark)
    validated = validation.validate_bodies(read_table(spark, tables_dir, "event_bodies"))
    return records.encode_records(validation.accepted_events_with_instant(validated))


def _staged(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ingest_json_to_topics(spark: SparkSession, bodies: DataFrame, root: str) -> tuple[DataFrame, DataFrame]:
    """Validate bodies, publish accepted events to ``root/topics`` and quarantine the rest.

    Returns the published records and the quarantined bodies, both as stored.
    Validated and encoded rows are each written once under ``root``, since the
    outputs and the round-robin counter read them more than once.
    """
    validated = _staged(validation.validate_bodies(bodies), os.path.join(root, "validated"))
    encoded = records.encode_records(validation.accepted_events_with_instant(validated))
    topics = os.path.join(root, "topics")
    quarantine = os.path.join(root, "quarantine")
    publish_records(_staged(encoded, os.path.join(root, "encoded")), topics)
    write_quarantine(validation.rejected_bodies(validated), quarantine)
    stored = spark.read.schema(
        "body_id bigint, key binary, value binary, timestamp timestamp, topic string, partition int"
    ).parquet(topics)
    return stored.select("body_id", "topic", "partition", "key", "value", "timestamp"), read_quarantine(
        spark, quarantine
    )


def ingest_json_to_topics_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish every accepted body as a keyed protobuf record; return the records as written."""
    session.configure(spark)
    session.shared_root(spark)
    root = session.fresh_dir(spark, "topics")
    published, _ = ingest_json_to_topics(spark, read_table(spark, tables_dir, "event_bodies"), root)
    return published


def publish_records_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Republish every stored record round-robin over three partitions; return them as written."""
    session.configure(spark)
    session.shared_root(spark)
    source = _topic_records(spark, tables_dir).select("topic", "key", "value", "timestamp")
    path = session.fresh_dir(spark, "publish")
    publish_records(source, path)
    return spark.read.schema("key binary, value binary, timestamp timestamp, topic string, partition int").parquet(
        path
    ).select("topic", "partition", "key", "value", "timestamp")


def read_records_job(spark: SparkSession, tables_dir: str, kinds=("view", "purchase")) -> DataFrame:
    """Records of the view and purchase topics, all partitions, with the record schema."""
    return records.read_records(_topic_records(spark, tables_dir), kinds)


def decode_records_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded message fields of every record with a value."""
    return records.decode_records(_topic_records(spark, tables_dir))


def flatten_records_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flat stored rows of every record that decodes, with the consumer's defaults."""
    stored, _ = records.flatten_records(records.decode_all(_topic_records(spark, tables_dir)))
    return stored


REJECTED_RECORDS = "rejected_records"


def consume(spark: SparkSession, topic_records: DataFrame, root: str, *, batch_id: int | None = None) -> dict[str, int]:
    """Decode, flatten and store records under ``root`` in one pass.

    Stored rows go to their kind's raw table on the UTC day of the event and
    keep ``topic, partition, offset`` so each traces back to its record;
    refused records go to ``rejected_records`` with their payload and a
    reason, on the day of the record. With ``batch_id`` the rows land in that
    batch's partitions, so a replayed micro-batch replaces rather than doubles
    them, and the number of rows stored per kind is returned.
    """
    rows = records.flatten_all(records.decode_all(topic_records))
    table_of = F.create_map(*[x for k, t in RAW_TABLE_NAMES.items() for x in (F.lit(k), F.lit(t))])
    routed = rows.select(
        F.when(F.col("ok"), F.element_at(table_of, F.col("kind"))).otherwise(F.lit(REJECTED_RECORDS)).alias("table"),
        day_key(F.coalesce(F.col("timestamp"), F.col("record_time"))).alias("day"),
        *[c for c in rows.columns if c not in ("ok", "record_time")],
    )
    if batch_id is None:
        write_tables(routed, root)
        return {}
    stored = Observation()
    routed = routed.withColumn("batch_id", F.lit(batch_id).cast("long"))
    routed = routed.observe(stored, *[F.count_if(F.col("table") == t).alias(k) for k, t in RAW_TABLE_NAMES.items()])
    write_tables(routed, root, extra_partition="batch_id")
    return stored.get


def read_consumed(
    spark: SparkSession, root: str, *, extra: tuple[str, ...] = (), batch_id: int | None = None
) -> DataFrame:
    """The three raw tables under ``root`` (or one batch's rows) as one frame keyed by record."""
    df = read_routed_kinds(spark, root, extra=RECORD_COLUMNS, batch_id=batch_id)
    return df.select(*RECORD_COLUMNS, "kind", *[n for n, _ in FLAT_COLUMNS], *extra)


REJECTED_RECORD = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("payload", T.BinaryType()),
        T.StructField("reason", T.StringType()),
    ]
)


def read_rejected_records(spark: SparkSession, root: str) -> DataFrame:
    """Records refused by the consumer under ``root``, with their payload and reason."""
    return read_routed(spark, root, REJECTED_RECORDS, REJECTED_RECORD).select(*REJECTED_RECORD.fieldNames())


def consume_topics_to_tables_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch consumer: every record decoded, flattened and stored; returns the stored rows."""
    session.configure(spark)
    session.shared_root(spark)
    root = session.fresh_dir(spark, "consume")
    consume(spark, _topic_records(spark, tables_dir), root)
    return read_consumed(spark, root).select(*RECORD_COLUMNS, "kind", *FLAT_COLUMN_NAMES)


def rollups_from_records_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Views per minute and product straight from the view topic's records."""
    views = records.read_records(_topic_records(spark, tables_dir), ("view",))
    stored, _ = records.flatten_records(records.decode_all(views))
    return rollups.views_per_minute(stored)



POSITIONS = list(RECORD_COLUMNS)


def consumer_lag(published: DataFrame, stored: DataFrame) -> DataFrame:
    """Per topic and partition: newest offsets published and stored, and the published records above the latter."""
    newest = stored.groupBy("topic", "partition").agg(F.max("offset").alias("newest_stored"))
    behind = F.col("newest_stored").isNull() | (F.col("offset") > F.col("newest_stored"))
    return (
        published.select(*POSITIONS)
        .join(F.broadcast(newest), ["topic", "partition"], "left")  # a row per topic partition
        .groupBy("topic", "partition")
        .agg(F.max("offset").alias("newest_published"), F.max("newest_stored").alias("newest_stored"), F.count_if(behind).alias("lag"))
    )


def consumer_lag_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the consumer is behind each topic partition."""
    return consumer_lag(_topic_records(spark, tables_dir), read_table(spark, tables_dir, "stored_records"))


def store_missing_records(spark: SparkSession, published: DataFrame, stored: DataFrame, root: str) -> DataFrame:
    """Store the published records whose position is not among ``stored``; return their rows.

    Rows, refused records and the positions now stored are kept under ``root``.
    """
    consume(spark, published.join(stored.select(*POSITIONS).distinct(), POSITIONS, "left_anti"), root)
    rows = read_consumed(spark, root)
    positions = rows.select(*POSITIONS, F.current_timestamp().alias("stored_at"))
    positions.write.mode("append").parquet(os.path.join(root, "stored_records"))
    return rows


def store_missing_records_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the records that the consumer has skipped or not read yet."""
    records_, stored = _topic_records(spark, tables_dir), read_table(spark, tables_dir, "stored_records")
    rows = store_missing_records(spark, records_, stored, session.fresh_dir(spark, "missing"))
    return rows.select(*POSITIONS, "kind", *FLAT_COLUMN_NAMES)


def storage_delay(published: DataFrame, stored: DataFrame) -> DataFrame:
    """Seconds from an event to its storage, per topic and hour of storage: median, 95 % and largest.

    A position stored several times counts at its earliest time; records never
    stored and positions without a record don't count. Equal delays are counted together
    before they are put in order, so percentiles are exact without holding every record.
    """
    first = stored.groupBy(*POSITIONS).agg(F.min("stored_at").alias("stored_at"))
    events = published.groupBy(*POSITIONS).agg(F.min("timestamp").alias("happened_at"))
    delay = F.unix_micros("stored_at") - F.unix_micros("happened_at")
    delays = first.join(events, POSITIONS).groupBy("topic", F.date_trunc("hour", "stored_at").alias("hour"), delay.alias("delay"))
    group = Window.partitionBy("topic", "hour")
    counted = delays.agg(F.count("*").alias("n")).select(
        "*",
        F.sum("n").over(group).alias("total"),
        F.sum("n").over(group.orderBy("delay").rowsBetween(Window.unboundedPreceding, 0)).alias("reached"),
    )
    seconds = lambda percent: F.min(F.when(F.col("reached") * 100 >= F.col("total") * percent, F.col("delay"))) / 1e6
    return counted.groupBy("topic", "hour").agg(
        F.sum("n").alias("stored"),
        seconds(50).alias("median_s"),
        seconds(95).alias("p95_s"),
        (F.max("delay") / 1e6).alias("max_s"),
        F.sum(F.when(F.col("delay") > 5_000_000, F.col("n")).otherwise(0)).alias("over_5s"),
    )


def storage_delay_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How fresh and how late the consumer has stored the topics' records."""
    return storage_delay(_topic_records(spark, tables_dir), read_table(spark, tables_dir, "stored_records"))


STORAGE_DELAY_SQL = """
WITH delays AS (
  SELECT topic, date_trunc('hour', stored_at) AS hour, epoch_us(stored_at) - epoch_us("timestamp") AS delay
  FROM (SELECT topic, "partition", "offset", min(stored_at) AS stored_at FROM stored_records GROUP BY ALL)
  JOIN (SELECT topic, "partition", "offset", min("timestamp") AS "timestamp" FROM topic_records GROUP BY ALL)
  USING (topic, "partition", "offset"))
SELECT topic, hour, count(*) AS stored, quantile_disc(delay, 0.5) / 1e6 AS median_s, quantile_disc(delay, 0.95) / 1e6 AS p95_s,
       max(delay) / 1e6 AS max_s, count(*) FILTER (WHERE delay > 5000000) AS over_5s
FROM delays GROUP BY ALL
"""

CONSUMER_LAG_SQL = """
WITH newest AS (SELECT topic, "partition", max("offset") AS newest_stored FROM stored_records GROUP BY ALL)
SELECT topic, "partition", max("offset") AS newest_published, any_value(newest_stored) AS newest_stored,
       count(*) FILTER (WHERE newest_stored IS NULL OR "offset" > newest_stored) AS lag
FROM topic_records LEFT JOIN newest USING (topic, "partition") GROUP BY topic, "partition"
"""

# Reference SQL (DuckDB) over the stored tables, used to cross-check the jobs.
READ_RECORDS_SQL = """
SELECT topic, "partition", "offset", "key", "value", "timestamp" FROM topic_records
WHERE topic IN ('events.views', 'events.purchases')
"""
