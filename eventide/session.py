"""Session settings and the shared working folder used by sinks and streams."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

UTC = "UTC"


def configure(spark: SparkSession) -> SparkSession:
    """Pin the session zone to UTC: minute buckets and day partitions are UTC."""
    spark.conf.set("spark.sql.session.timeZone", UTC)
    return spark


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Stored tables, stream checkpoints and lineage cuts live under it. A session
    on one machine that names none gets a new local folder; on a cluster, where
    executors couldn't share it, that is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local") or "cluster" in spark.sparkContext.master:
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = tempfile.mkdtemp(prefix="eventide-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the shared root for one run of a job."""
    return os.path.join(shared_root(spark), "eventide", f"{label}-{uuid.uuid4().hex}")


def ship_code() -> None:
    """Send this package's code to Python workers with each task.

    Functions that run inside tasks (Arrow-batch decoders, per-partition
    summaries) are pickled by value, so executors need no copy of the package
    installed.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__package__])
