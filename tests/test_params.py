"""Top-products request parameters: limit, period and metric rules."""

from __future__ import annotations

import pytest

from eventide.functions import params
from eventide.operators import ranking
from tests.helpers import ts

CASES = [
    ("20", "1h", "views", True, None),
    ("+20", "01h", "views", True, None),
    ("100", "+24h", "views", True, None),
    ("0", "1h", "views", False, "x"),
    ("101", "1h", "views", False, "x"),
    ("-5", "1h", "views", False, "x"),
    ("abc", "1h", "views", False, "x"),
    ("20.0", "1h", "views", False, "x"),
    (" 20", "1h", "views", False, "x"),
    (None, "1h", "views", False, "x"),
    ("", "1h", "views", False, "x"),
    ("20", "1d", "views", False, "invalid_format"),
    ("20", "h", "views", False, "invalid_format"),
    ("20", "1H", "views", False, "invalid_format"),
    ("20", "1.5h", "views", False, "invalid_format"),
    ("20", "-1h", "views", False, "invalid_format"),
    ("20", "24h ", "views", False, "invalid_format"),
    ("20", None, "views", False, "invalid_format"),
    ("20", "99999999999999999999h", "views", False, "out_of_range"),
    ("20", "0h", "views", False, "out_of_range"),
    ("20", "25h", "views", False, "out_of_range"),
    ("20", "4294967295h", "views", False, "out_of_range"),
    ("20", "1h", "clicks", False, "x"),
    ("20", "1h", "Views", False, "x"),
    ("20", "1h", None, False, "x"),
]


def test_request_table_rules(spark):
    rows = [(i, ts("2025-06-03 12:00:00"), lim, per, met) for i, (lim, per, met, _, _) in enumerate(CASES)]
    df = spark.createDataFrame(rows, "request_id long, requested_at timestamp, limit_param string, period string, metric string")
    out = {r.request_id: r for r in ranking.validate_product_queries(df).collect()}
    for i, (_, _, _, valid, error) in enumerate(CASES):
        assert out[i].valid is valid, CASES[i]
        if valid:
            assert out[i].error is None
        elif error != "x":
            assert out[i].error == error, CASES[i]
        else:
            assert out[i].error, CASES[i]


@pytest.mark.parametrize("period,hours", [("1h", 1), ("01h", 1), ("+24h", 24)])
def test_check_period(period, hours):
    assert params.check_period(period) == hours


def test_answers_respect_each_limit(spark):
    parts = spark.createDataFrame(
        [(1, ts("2025-06-03 11:30:00"), f"p{i}", i) for i in range(1, 30)] + [(1, ts("2025-06-03 09:00:00"), "old", 1000)],
        "part_id long, minute timestamp, product_id string, views long",
    )
    queries = spark.createDataFrame(
        [(1, ts("2025-06-03 12:00:00.7"), "3", "1h", "views"), (2, ts("2025-06-03 12:00:00"), "2", "3h", "views"),
         (3, ts("2025-06-03 12:00:00"), "0", "1h", "views"), (4, ts("2025-06-03 13:00:00"), "5", "1h", "views")],
        "request_id long, requested_at timestamp, limit_param string, period string, metric string",
    )
    got = {}
    for r in ranking.answer_product_queries(queries, parts).collect():
        got.setdefault(r.request_id, []).append((r.rank, r.product_id, r["count"]))
    assert sorted(got[1]) == [(1, "p29", 29), (2, "p28", 28), (3, "p27", 27)]
    assert sorted(got[2]) == [(1, "old", 1000), (2, "p29", 29)]
    assert 3 not in got and 4 not in got


@pytest.mark.parametrize("seed", [11, 5, 23])
def test_answers_equal_brute_force_with_many_products(spark, seed):
    import datetime as dt
    import random

    rng = random.Random(seed)
    base = ts("2025-06-03 00:00:00")
    parts = []
    for i in range(4000):
        product = f"p{int(rng.paretovariate(1.2)) % 300:03d}"
        minute = base + dt.timedelta(minutes=rng.randrange(0, 6 * 60))
        parts.append((i % 17, minute, product, rng.choice([1, 1, 2, 5])))
    queries = []
    for i in range(60):
        at = base + dt.timedelta(minutes=rng.randrange(60, 7 * 60), seconds=rng.choice([0, 0, 17, 59]))
        queries.append((i, at, str(rng.choice([1, 3, 20, 100])), f"{rng.choice([1, 2, 3])}h", "views"))
    parts_df = spark.createDataFrame(parts, "part_id long, minute timestamp, product_id string, views long")
    queries_df = spark.createDataFrame(queries, "request_id long, requested_at timestamp, limit_param string, period string, metric string")
    got = {}
    for r in ranking.answer_product_queries(queries_df, parts_df).collect():
        got.setdefault(r.request_id, []).append((r.rank, r.product_id, r["count"]))
    for rid, at, limit, period, _ in queries:
        cutoff = at.replace(microsecond=0) - dt.timedelta(hours=int(period[:-1]))
        counts = {}
        for _, minute, product, views in parts:
            if minute >= cutoff:
                counts[product] = counts.get(product, 0) + views
        ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[: int(limit)]
        expected = [(i + 1, p, c) for i, (p, c) in enumerate(ranked)]
        assert sorted(got.get(rid, [])) == expected, rid
