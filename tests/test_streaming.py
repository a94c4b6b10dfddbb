"""Streams equal their batch jobs for any split into files, across restarts and on replay."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from eventide.operators import rollups
from eventide.sources.tables import read_table
from eventide.streaming import rollups as stream_rollups


def split_table(src_dir: str, name: str, dst_dir: str, parts: int, first: int | None = None) -> None:
    """Copy a table as ``parts`` files ``<name>-<i>.parquet``; only the first ``first`` when given."""
    table = pq.read_table(os.path.join(src_dir, f"{name}.parquet"))
    step = -(-table.num_rows // parts)
    for i in range(parts if first is None else first):
        pq.write_table(table.slice(i * step, step), os.path.join(dst_dir, f"{name}-{i}.parquet"))


def drop_last_commit(root: str, checkpoint_name: str) -> None:
    commits = os.path.join(root, "checkpoints", checkpoint_name, "commits")
    last = max((f for f in os.listdir(commits) if f.isdigit()), key=int)
    os.remove(os.path.join(commits, last))
    checksum = os.path.join(commits, f".{last}.crc")
    if os.path.exists(checksum):
        os.remove(checksum)


@pytest.fixture(scope="module")
def small(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_views_per_minute_split_restart_replay(spark, small, tmp_path):
    src = str(tmp_path / "in")
    root = str(tmp_path / "out")
    os.makedirs(src)
    split_table(small, "view_events", src, 3, first=2)
    stream_rollups.stream_views_per_minute(spark, src, root)
    split_table(small, "view_events", src, 3)
    stream_rollups.stream_views_per_minute(spark, src, root)
    drop_last_commit(root, "views_per_minute")
    streamed = stream_rollups.stream_views_per_minute(spark, src, root)
    batch = rollups.views_per_minute(read_table(spark, small, "view_events"))
    assert sorted(streamed.collect()) == sorted(batch.collect())


def test_conversions_from_two_streams(spark, small, tmp_path):
    src = str(tmp_path / "in")
    os.makedirs(src)
    split_table(small, "click_events", src, 2)
    split_table(small, "purchase_events", src, 3)
    streamed = stream_rollups.stream_conversions_per_minute(spark, src, str(tmp_path / "out"))
    batch = rollups.conversions_per_minute(
        read_table(spark, small, "click_events"), read_table(spark, small, "purchase_events")
    )
    assert sorted(streamed.collect()) == sorted(batch.collect())


def test_revenue_stream(spark, small, tmp_path):
    src = str(tmp_path / "in")
    os.makedirs(src)
    split_table(small, "purchase_events", src, 3)
    streamed = stream_rollups.stream_revenue_by_minute(spark, src, str(tmp_path / "out"))
    batch = rollups.revenue_by_minute(read_table(spark, small, "purchase_events"))
    assert sorted(streamed.collect()) == sorted(batch.collect())


def test_top_products_stream(spark, small, tmp_path):
    src = str(tmp_path / "in")
    os.makedirs(src)
    split_table(small, "view_events", src, 4)
    streamed = stream_rollups.stream_top_products(spark, src, str(tmp_path / "out"))
    from eventide.plans.analytics import top_products_job

    assert streamed.orderBy("rank").collect() == top_products_job(spark, small).orderBy("rank").collect()
