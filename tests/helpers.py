"""Helpers: build small frames and compare Spark results with DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from decimal import Decimal

import duckdb
import pandas as pd


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def duckdb_rows(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(value):
    if value is None or value is pd.NA or value is pd.NaT:
        return None
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, Decimal):
        return int(value)
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value).hex()
    if isinstance(value, (pd.Timestamp, dt.date)):
        return pd.Timestamp(value).tz_localize(None).isoformat() if pd.Timestamp(value).tzinfo else pd.Timestamp(value).isoformat()
    if hasattr(value, "item"):
        return _norm(value.item())
    return value


def _rows(df: pd.DataFrame, columns) -> list[tuple]:
    rows = [tuple(_norm(v) for v in r) for r in df[list(columns)].itertuples(index=False, name=None)]
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def _close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return abs(a - b) <= 1e-6 * max(1.0, abs(a), abs(b))
    return a == b


def assert_same_rows(spark_df, reference: pd.DataFrame) -> None:
    columns = list(spark_df.columns)
    mine, theirs = _rows(spark_df.toPandas(), columns), _rows(reference, columns)
    assert len(mine) == len(theirs), f"{len(mine)} rows vs {len(theirs)}"
    for x, y in zip(mine, theirs):
        assert all(_close(a, b) for a, b in zip(x, y)), f"{x} != {y}"


def collect_sorted(df, *cols):
    return [tuple(r) for r in df.orderBy(*cols).collect()]
