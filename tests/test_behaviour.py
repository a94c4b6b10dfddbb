"""Session behaviour, daily sales, and the consumer's position and delay, against their reference SQL."""

from __future__ import annotations

import os

import pytest

from eventide.plans import behaviour, sales, topics
from tests.helpers import assert_same_rows, duckdb_rows

CASES = [
    (behaviour.product_conversion_funnel_job, behaviour.PRODUCT_CONVERSION_FUNNEL_SQL),
    (behaviour.revenue_by_referrer_job, behaviour.REVENUE_BY_REFERRER_SQL),
    (behaviour.products_viewed_together_job, behaviour.PRODUCTS_VIEWED_TOGETHER_SQL),
    (topics.consumer_lag_job, topics.CONSUMER_LAG_SQL),
    (topics.storage_delay_job, topics.STORAGE_DELAY_SQL),
    (sales.daily_sales_job, sales.DAILY_SALES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_job_equals_reference_sql(spark, data_dir, job, sql):
    tables = os.path.join(data_dir, "sf0.01")
    assert_same_rows(job(spark, tables), duckdb_rows(tables, sql))


def test_missing_records_complete_the_stored_ones(spark, data_dir, tmp_path):
    from eventide.sources.tables import read_table

    tables = os.path.join(data_dir, "sf0.001")
    published, stored = read_table(spark, tables, "topic_records"), read_table(spark, tables, "stored_records")
    rows = topics.store_missing_records(spark, published, stored, str(tmp_path)).select(*topics.POSITIONS)
    everything = topics.flatten_records_job(spark, tables).select(*topics.POSITIONS)
    assert rows.join(stored, topics.POSITIONS, "left_semi").count() == 0
    assert sorted(everything.exceptAll(rows).collect()) == sorted(
        everything.join(stored.select(*topics.POSITIONS), topics.POSITIONS, "left_semi").collect()
    )
    now = stored.unionByName(spark.read.parquet(str(tmp_path / "stored_records")))
    assert topics.store_missing_records(spark, published, now, str(tmp_path / "again")).count() == 0
