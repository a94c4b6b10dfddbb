"""Raw tables keep every batch, and streams read tables stored as folders."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from eventide.plans import rollup_jobs
from eventide.sources.tables import read_events, read_table, write_events
from eventide.streaming import rollups


@pytest.fixture(scope="module")
def folder_tables(data_dir, tmp_path_factory):
    """The small tables, each stored as a folder of three files."""
    target = tmp_path_factory.mktemp("folders")
    for name in ("view_events", "click_events", "purchase_events", "event_bodies", "topic_records", "request_log"):
        table = pq.read_table(os.path.join(data_dir, "sf0.001", f"{name}.parquet"))
        (target / f"{name}.parquet").mkdir()
        step = -(-table.num_rows // 3)
        for i in range(3):
            pq.write_table(table.slice(i * step, step), target / f"{name}.parquet" / f"part-{i}.parquet")
    return str(target)


def _rows(df, *without):
    return sorted(map(str, df.drop(*without).collect()))


def test_maintained_rollups_hold_the_last_day(spark, folder_tables):
    kept = rollups.maintain_rollup_store(spark, folder_tables)
    for name in ("views_per_minute", "revenue_by_minute", "conversions_per_minute"):
        whole = getattr(rollup_jobs, f"{name}_job")(spark, folder_tables).where("minute >= '2025-06-03'")
        assert _rows(kept.where(kept["rollup"] == name).select(*whole.columns)) == _rows(whole)


def test_batches_of_one_day_are_all_kept(spark, data_dir, tmp_path):
    views = read_table(spark, os.path.join(data_dir, "sf0.001"), "view_events").where("date(timestamp) = '2025-06-02'")
    first, second = views.limit(3).checkpoint(), views.orderBy("user_id").limit(2).checkpoint()
    path = str(tmp_path / "views")
    write_events(first, "view", path, batch_id=1)
    write_events(second, "view", path, batch_id=2)
    write_events(first, "view", path, batch_id=1)
    stored = read_events(spark, path, "view").select(*views.columns)
    assert _rows(stored) == _rows(first.unionAll(second))
