"""Raw-table storage jobs: write stored rows day-partitioned and read time ranges back."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession

from eventide import session
from eventide.schemas import stored_event
from eventide.sources.tables import RAW_TABLE_NAMES, read_events, read_table, read_view_range, write_events

# The example range read from the stored view table.
RANGE_START = dt.datetime(2025, 6, 3)
RANGE_STOP = dt.datetime(2025, 6, 3, 6)


def write_events_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every stored view row to a fresh day-partitioned raw table and read it back."""
    session.configure(spark)
    path = os.path.join(session.fresh_dir(spark, "raw"), RAW_TABLE_NAMES["view"])
    write_events(read_table(spark, tables_dir, "view_events"), "view", path, batch_id=0)
    return read_events(spark, path, "view").select(*[f.name for f in stored_event("view").fields], "day")


def read_view_range_job(
    spark: SparkSession, tables_dir: str, *, start=RANGE_START, stop=RANGE_STOP
) -> DataFrame:
    """Stored view rows with ``start <= timestamp < stop``, read with the declared schema."""
    session.configure(spark)
    return read_view_range(read_table(spark, tables_dir, "view_events"), start, stop)


# Reference SQL (DuckDB) over the stored tables, used to cross-check the jobs.
WRITE_EVENTS_SQL = """
SELECT user_id, product_id, session_id, "timestamp", source, duration_ms, referrer,
       CAST(strftime("timestamp", '%Y%m%d') AS INTEGER) AS day
FROM view_events
"""

READ_VIEW_RANGE_SQL = """
SELECT * FROM view_events
WHERE "timestamp" >= TIMESTAMP '2025-06-03 00:00:00' AND "timestamp" < TIMESTAMP '2025-06-03 06:00:00'
"""
