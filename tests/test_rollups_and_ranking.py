"""Rollups, trailing periods, expiry and top-products ranking on small hand-built rows."""

from __future__ import annotations

from decimal import Decimal

import pytest

from eventide.functions.params import InvalidPeriod
from eventide.operators import ranking, rollups
from eventide.schemas import stored_event
from tests.helpers import ts

P_A = "00000002-0000-4000-8000-00000000000a"
P_B = "00000002-0000-4000-8000-00000000000b"


def views_df(spark, rows):
    """rows: (product_id, time text)."""
    data = [("u", p, "s", ts(t), "web", 1000, "direct") for p, t in rows]
    return spark.createDataFrame(data, stored_event("view"))


def top(spark, rows, *, limit=20, period="1h", as_of="2024-01-30 12:00:00"):
    rollup = rollups.views_per_minute(views_df(spark, rows))
    out = ranking.top_products(rollup, limit=limit, period=period, metric="views", as_of=as_of)
    return [(r.rank, r.product_id, r["count"]) for r in out.orderBy("rank").collect()]


def test_one_and_two_hour_scenario(spark):
    rows = [(P_A, "2024-01-30 11:30:00")] * 10 + [(P_B, "2024-01-30 11:30:00")] * 3 + [(P_B, "2024-01-30 10:30:00")] * 10
    assert top(spark, rows, period="1h") == [(1, P_A, 10), (2, P_B, 3)]
    assert top(spark, rows, period="2h") == [(1, P_B, 13), (2, P_A, 10)]


def test_cutoff_applies_to_bucket_start(spark):
    assert top(spark, [(P_A, "2024-01-30 11:00:00")], as_of="2024-01-30 12:00:00") == [(1, P_A, 1)]
    assert top(spark, [(P_A, "2024-01-30 11:00:45")], as_of="2024-01-30 12:00:30") == []


def test_future_events_and_duplicates_count(spark):
    rows = [(P_A, "2024-01-30 13:00:00"), (P_B, "2024-01-30 11:59:00"), (P_B, "2024-01-30 11:59:00")]
    assert top(spark, rows) == [(1, P_B, 2), (2, P_A, 1)]


def test_ties_break_on_product_id(spark):
    rows = [(P_B, "2024-01-30 11:30:00")] * 5 + [(P_A, "2024-01-30 11:30:00")] * 5
    assert top(spark, rows, limit=1) == [(1, P_A, 5)]


@pytest.mark.parametrize("limit,metric", [(0, "views"), (101, "views"), (20, "clicks"), (20, "Views")])
def test_bad_limit_or_metric(spark, limit, metric):
    rollup = rollups.views_per_minute(views_df(spark, []))
    with pytest.raises(ValueError):
        ranking.top_products(rollup, limit=limit, period="1h", metric=metric, as_of="2024-01-30 12:00:00")


@pytest.mark.parametrize(
    "period,code",
    [("1d", "invalid_format"), ("h", "invalid_format"), ("1H", "invalid_format"), ("1.5h", "invalid_format"),
     ("-1h", "invalid_format"), ("0h", "out_of_range"), ("25h", "out_of_range")],
)
def test_bad_period(spark, period, code):
    rollup = rollups.views_per_minute(views_df(spark, []))
    with pytest.raises(InvalidPeriod) as err:
        ranking.top_products(rollup, limit=20, period=period, metric="views", as_of="2024-01-30 12:00:00")
    assert err.value.code == code


def test_top_from_views_equals_top_from_rollup(spark):
    rows = [(P_A, "2024-01-30 11:00:59"), (P_B, "2024-01-30 10:59:59"), (P_B, "2024-01-30 11:01:00")]
    views = views_df(spark, rows)
    a = ranking.top_products_from_views(views, limit=5, period="1h", metric="views", as_of="2024-01-30 12:00:30")
    b = ranking.top_products(rollups.views_per_minute(views), limit=5, period="1h", metric="views",
                             as_of="2024-01-30 12:00:30")
    assert a.collect() == b.collect()


def purchases_df(spark, rows):
    data = [("u", "p", "o", "s", ts(t), q, c, cur, "card") for t, q, c, cur in rows]
    return spark.createDataFrame(data, stored_event("purchase"))


def test_revenue_sums_across_currencies_and_drops_zero_minutes(spark):
    rows = [("2024-01-30 11:00:10", 2, 500, "USD"), ("2024-01-30 11:00:20", 1, 250, "EUR"),
            ("2024-01-30 11:01:00", 0, 500, "USD")]
    out = rollups.revenue_by_minute(purchases_df(spark, rows)).collect()
    assert [(r.minute, r.revenue_cents) for r in out] == [(ts("2024-01-30 11:00:00"), Decimal(1250))]


def test_revenue_does_not_overflow(spark):
    big = 4 * 10**17
    rows = [("2024-01-30 11:00:00", 20, big, "USD")] * 3
    out = rollups.revenue_by_minute(purchases_df(spark, rows)).collect()
    assert out[0].revenue_cents == Decimal(3 * 20 * big)


def test_conversions(spark):
    clicks = spark.createDataFrame(
        [("u", "p", "s", ts(t), "web", 1, "c") for t in ["2024-01-30 11:00:01"] * 3 + ["2024-01-30 11:01:00"]],
        stored_event("click"),
    )
    purchases = purchases_df(
        spark, [("2024-01-30 11:01:05", 1, 1, "USD"), ("2024-01-30 11:01:06", 0, 0, "USD"), ("2024-01-30 11:02:00", 1, 1, "USD")]
    )
    out = rollups.conversions_per_minute(clicks, purchases).orderBy("minute").collect()
    assert [(r.clicks, r.purchases) for r in out] == [(3, 0), (1, 2), (0, 1)]


def test_expiry_keeps_the_boundary_bucket(spark):
    parts = spark.createDataFrame(
        [(1, ts("2024-01-29 11:59:00"), P_A, 1), (1, ts("2024-01-29 12:00:00"), P_A, 1), (1, ts("2024-01-31 00:00:00"), P_A, 1)],
        "part_id long, minute timestamp, product_id string, views long",
    )
    kept = rollups.expire_rollup(parts, "2024-01-30 12:00:00").orderBy("minute").collect()
    assert [r.minute for r in kept] == [ts("2024-01-29 12:00:00"), ts("2024-01-31 00:00:00")]


def test_any_split_gives_the_same_rollup(spark):
    rows = [(P_A if i % 3 else P_B, f"2024-01-30 11:{i % 7:02d}:{i % 60:02d}") for i in range(200)]
    views = views_df(spark, rows)
    whole = rollups.views_per_minute(views)
    halves = views.randomSplit([0.3, 0.7], seed=7)
    parts = rollups.views_per_minute(halves[0]).unionByName(rollups.views_per_minute(halves[1]))
    merged = rollups.merge_rollup(parts, ["minute", "product_id"], ["views"])
    assert sorted(whole.collect()) == sorted(merged.collect())
    again = rollups.merge_rollup(merged, ["minute", "product_id"], ["views"])
    assert sorted(again.collect()) == sorted(merged.collect())


def test_every_period_counts_never_fall(spark):
    parts = spark.createDataFrame(
        [(1, ts("2024-01-30 23:30:00"), P_A, 2), (1, ts("2024-01-30 20:10:00"), P_B, 5), (1, ts("2024-01-30 01:00:00"), P_A, 4),
         (1, ts("2024-01-29 23:59:00"), P_B, 100)],
        "part_id long, minute timestamp, product_id string, views long",
    )
    out = ranking.top_products_every_period(parts, as_of="2024-01-31 00:00:00")
    got = {(r.period, r.product_id): r["count"] for r in out.collect()}
    assert got[("1h", P_A)] == 2 and ("1h", P_B) not in got
    assert got[("4h", P_B)] == 5 and got[("23h", P_A)] == 6 and got[("24h", P_A)] == 6
    assert ("24h", P_B) in got and got[("24h", P_B)] == 5
    assert {r.period for r in out.collect()} == {f"{h}h" for h in range(1, 25)}


def test_approximate_top_is_within_error(spark):
    data = [(f"p{i % 50:03d}",) for i in range(5000)] + [("hot",)] * 2000 + [(None,)] * 30
    views = spark.createDataFrame(data, "product_id string").repartition(7)
    exact = {r.product_id: r["count"] for r in views.groupBy("product_id").count().collect()}
    n = sum(exact.values())
    approx = ranking.top_products_approx(views, limit=20, error=0.001).collect()
    assert len(approx) == 20 and approx[0].product_id == "hot"
    for r in approx:
        assert abs(r.est - exact[r.product_id]) <= 0.001 * n


def test_rows_with_missing_time_or_product(spark):
    data = [("u", None, "s", ts("2024-01-30 11:30:00"), "web", 1, "d"), ("u", P_A, "s", None, "web", 1, "d"),
            ("u", P_A, "s", ts("2024-01-30 11:30:10"), "web", 1, "d")]
    views = spark.createDataFrame(data, stored_event("view"))
    counts = {(r.minute, r.product_id): r.views for r in rollups.views_per_minute(views).collect()}
    assert counts == {(ts("2024-01-30 11:30:00"), None): 1, (None, P_A): 1, (ts("2024-01-30 11:30:00"), P_A): 1}
    top = ranking.top_products(rollups.views_per_minute(views), limit=5, period="1h", metric="views",
                               as_of="2024-01-30 12:00:00").collect()
    assert [(r.rank, r.product_id) for r in top] == [(1, P_A), (2, None)]


def test_requests_over_many_products_with_one_view_each(spark):
    from pyspark.sql import functions as F

    rollup = spark.range(20_000).select(
        F.timestamp_seconds(1_748_822_400 + F.col("id") % 2880 * 60).alias("minute"),
        F.format_string("p%05d", "id").alias("product_id"),
        F.lit(1).cast("long").alias("views"),
    )
    asked = [(i, ts(f"2025-06-03 {i % 24:02}:{i % 60:02}:30"), "3", f"{i % 24 + 1}h", "views") for i in range(200)]
    queries = spark.createDataFrame(asked, "request_id long, requested_at timestamp, limit_param string, period string, metric string")
    answers = ranking.answer_product_queries(queries, rollup)
    found = {(r.request_id, r["rank"]): (r.product_id, r["count"]) for r in answers.collect()}
    for request, at, _, period, _ in asked:
        cutoff = at.timestamp() - 3600 * int(period[:-1])
        later = [i for i in range(20_000) if 1_748_822_400 + i % 2880 * 60 >= cutoff][:3]
        assert [found.get((request, n + 1)) for n in range(3)] == [(f"p{i:05}", 1) for i in later]
