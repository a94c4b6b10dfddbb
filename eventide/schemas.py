"""Declared schemas of events, stored tables, rollups, records and monitoring data.

Each event kind is declared once; the nested (wire) form and the flat (stored)
form are derived from the same field lists.
"""

from __future__ import annotations

from pyspark.sql import types as T

KINDS = ("click", "view", "purchase")

# Metadata fields per kind, in message order: (name, "string" | "u64").
METADATA_FIELDS = {
    "click": (("source", "string"), ("position", "u64"), ("category", "string")),
    "view": (("source", "string"), ("duration_ms", "u64"), ("referrer", "string")),
    "purchase": (
        ("quantity", "u64"),
        ("price_cents", "u64"),
        ("currency", "string"),
        ("payment_method", "string"),
    ),
}

# Top-level id fields per kind, in message order.
ID_FIELDS = {
    "click": ("user_id", "product_id", "session_id"),
    "view": ("user_id", "product_id", "session_id"),
    "purchase": ("user_id", "product_id", "order_id", "session_id"),
}

TOPICS = {"click": "events.clicks", "view": "events.views", "purchase": "events.purchases"}
KIND_OF_TOPIC = {topic: kind for kind, topic in TOPICS.items()}

# Given table names of the stored raw events.
EVENT_TABLES = {"click": "click_events", "view": "view_events", "purchase": "purchase_events"}


def _spark_type(kind: str) -> T.DataType:
    return T.StringType() if kind == "string" else T.LongType()


def metadata_struct(kind: str) -> T.StructType:
    return T.StructType([T.StructField(n, _spark_type(t)) for n, t in METADATA_FIELDS[kind]])


def nested_event(kind: str) -> T.StructType:
    """Typed nested event, as parsed from a JSON body."""
    fields = [T.StructField("user_id", T.StringType()), T.StructField("product_id", T.StringType())]
    if kind == "purchase":
        fields.append(T.StructField("order_id", T.StringType()))
    fields += [
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("session_id", T.StringType()),
        T.StructField("metadata", metadata_struct(kind)),
    ]
    return T.StructType(fields)


def stored_event(kind: str) -> T.StructType:
    """Flat stored row of one kind, in table column order."""
    fields = [T.StructField("user_id", T.StringType()), T.StructField("product_id", T.StringType())]
    if kind == "purchase":
        fields.append(T.StructField("order_id", T.StringType()))
    fields += [T.StructField("session_id", T.StringType()), T.StructField("timestamp", T.TimestampType())]
    fields += [T.StructField(n, _spark_type(t)) for n, t in METADATA_FIELDS[kind]]
    return T.StructType(fields)


# Union of the three flat kinds: every column any kind has, in a fixed order.
FLAT_COLUMNS = (
    ("user_id", T.StringType()),
    ("product_id", T.StringType()),
    ("order_id", T.StringType()),
    ("session_id", T.StringType()),
    ("timestamp", T.TimestampType()),
    ("source", T.StringType()),
    ("position", T.LongType()),
    ("category", T.StringType()),
    ("duration_ms", T.LongType()),
    ("referrer", T.StringType()),
    ("quantity", T.LongType()),
    ("price_cents", T.LongType()),
    ("currency", T.StringType()),
    ("payment_method", T.StringType()),
)
FLAT_COLUMN_NAMES = tuple(n for n, _ in FLAT_COLUMNS)

EVENT_BODIES = T.StructType(
    [
        T.StructField("body_id", T.LongType()),
        T.StructField("route", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

TOPIC_RECORDS = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)

VIEW_MINUTE_PARTS = T.StructType(
    [
        T.StructField("part_id", T.LongType()),
        T.StructField("minute", T.TimestampType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("views", T.LongType()),
    ]
)

REQUEST_LOG = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("job", T.StringType()),
        T.StructField("instance", T.StringType()),
        T.StructField("endpoint", T.StringType()),
        T.StructField("method", T.StringType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("duration_s", T.DoubleType()),
    ]
)

METRIC_SAMPLES = T.StructType(
    [
        T.StructField("metric", T.StringType()),
        T.StructField("job", T.StringType()),
        T.StructField("instance", T.StringType()),
        T.StructField("endpoint", T.StringType()),
        T.StructField("method", T.StringType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("le", T.DoubleType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("value", T.DoubleType()),
    ]
)

WRITE_LOG = T.StructType(
    [
        T.StructField("worker", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("written", T.LongType()),
    ]
)

PRODUCT_QUERIES = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("limit_param", T.StringType()),
        T.StructField("period", T.StringType()),
        T.StructField("metric", T.StringType()),
    ]
)

STORED_RECORDS = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("stored_at", T.TimestampType()),
    ]
)

TABLE_SCHEMAS = {
    "view_events": stored_event("view"),
    "click_events": stored_event("click"),
    "purchase_events": stored_event("purchase"),
    "event_bodies": EVENT_BODIES,
    "topic_records": TOPIC_RECORDS,
    "stored_records": STORED_RECORDS,
    "view_minute_parts": VIEW_MINUTE_PARTS,
    "request_log": REQUEST_LOG,
    "metric_samples": METRIC_SAMPLES,
    "write_log": WRITE_LOG,
    "product_queries": PRODUCT_QUERIES,
}

REJECTED = T.StructType(
    [
        T.StructField("body_id", T.LongType()),
        T.StructField("kind", T.StringType()),
        T.StructField("payload", T.BinaryType()),
        T.StructField("reason", T.StringType()),
    ]
)
