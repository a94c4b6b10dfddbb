"""Top-products ranking over trailing periods.

A view counts when the start of its minute bucket is at or after
``as_of - period``; there is no upper bound, so future-dated views count.
Ranks order by count descending, then ``product_id`` ascending as text.

Every ranking is a partial aggregate, a shuffle on ``product_id`` and a final
aggregate, then a bounded top-k (``TakeOrderedAndProject`` or a
``WindowGroupLimit`` per group), so hot products are absorbed map-side and no
task ever holds more than the limit per group.
"""

from __future__ import annotations

import datetime as dt

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions import params
from eventide.functions.times import ceil_to_minute, to_datetime, ts_lit
from eventide.operators.rollups import trailing_period
from eventide.sources.tables import since


def ranked_order() -> tuple:
    """Count descending, then ``product_id`` ascending as text; a missing id sorts last."""
    return (F.desc_nulls_last("count"), F.asc_nulls_last("product_id"))


def check_request(limit: int, period: str, metric: str) -> int:
    """Validate request arguments; returns the period's hours or raises ``ValueError``."""
    params.check_limit(limit)
    params.check_metric(metric)
    return params.check_period(period)


def rank_counts(counts: DataFrame, limit: int) -> DataFrame:
    """``(product_id, count)`` -> the ``limit`` best as ``(rank, product_id, count)``.

    ``orderBy`` next to ``limit`` plans as ``TakeOrderedAndProject``: each task
    keeps its own top ``limit`` and only those rows meet in one place.
    """
    top = counts.orderBy(*ranked_order()).limit(limit)
    rank = F.row_number().over(Window.orderBy(*ranked_order())).cast("int")
    return top.select(rank.alias("rank"), "product_id", F.col("count").cast("long").alias("count"))


def top_products(rollup: DataFrame, *, limit: int, period: str, metric: str, as_of) -> DataFrame:
    """Rank products by summed views in a per-minute rollup over a trailing period."""
    hours = check_request(limit, period, metric)
    _, column = params.METRICS[metric]
    counts = trailing_period(rollup, hours, as_of).groupBy("product_id").agg(F.sum(column).alias("count"))
    return rank_counts(counts, limit)


def top_products_from_views(views: DataFrame, *, limit: int, period: str, metric: str, as_of) -> DataFrame:
    """Rank products straight from stored view rows.

    ``minute(ts) >= cutoff`` is rewritten exactly as ``ts >= ceil_minute(cutoff)``,
    a predicate on a stored column that reaches the Parquet scan.
    """
    hours = check_request(limit, period, metric)
    first_minute = ceil_to_minute(to_datetime(as_of) - dt.timedelta(hours=hours))
    counts = (
        since(views, first_minute)
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    return rank_counts(counts, limit)


def top_k_per_group(counts: DataFrame, group: list[str], k: int) -> DataFrame:
    """Best ``k`` rows per group by count desc, product_id asc, with their rank.

    ``row_number() <= k`` is planned with a partial ``WindowGroupLimit`` before
    the shuffle, so a group's rows are cut to ``k`` per task first.
    """
    w = Window.partitionBy(*group).orderBy(*ranked_order())
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= F.lit(k))


def top_products_every_period(
    rollup: DataFrame, *, as_of, limit: int = 20, metric: str = "views", max_hours: int = params.MAX_HOURS
) -> DataFrame:
    """Top products for every period from 1 h to ``max_hours`` in one pass.

    Each row is tagged with the shortest period it counts for,
    ``max(1, ceil((as_of - minute) / 1 h))``; per product the period sums are
    accumulated over at most ``max_hours`` rows, so the table is read once.
    """
    params.check_limit(limit)
    params.check_metric(metric)
    _, column = params.METRICS[metric]
    as_of_ts = ts_lit(as_of)
    age_s = F.unix_micros(as_of_ts) - F.unix_micros(F.col("minute"))
    first_hour = F.greatest(F.lit(1), F.ceil(age_s / F.lit(3_600_000_000)).cast("int"))
    per_hour = (
        rollup.where(F.col("minute") >= ts_lit(to_datetime(as_of) - dt.timedelta(hours=max_hours)))
        .groupBy("product_id", first_hour.alias("h"))
        .agg(F.sum(column).alias("n"))
    )
    # Running sum over the hours in which the product has rows, then spread
    # each running value over the hours up to the next such hour.
    w = Window.partitionBy("product_id").orderBy("h")
    spread = (
        per_hour.withColumn("count", F.sum("n").over(w))
        .withColumn("until", F.coalesce(F.lead("h").over(w) - 1, F.lit(max_hours)))
        .select("product_id", "count", F.explode(F.sequence("h", "until")).alias("hours"))
    )
    ranked = top_k_per_group(spread, ["hours"], limit)
    return ranked.select(
        F.concat(F.col("hours").cast("string"), F.lit("h")).alias("period"),
        "rank",
        "product_id",
        F.col("count").cast("long").alias("count"),
    )


def validate_product_queries(queries: DataFrame) -> DataFrame:
    """Check the raw parameters of each top-products request.

    Adds ``limit_n``, ``hours``, ``valid`` and ``error`` (NULL when valid;
    ``invalid_format`` or ``out_of_range`` when the period is the only fault).
    """
    limit_n = params.limit_value(F.col("limit_param"))
    period_err = params.period_error(F.col("period"))
    metric_err = params.metric_error(F.col("metric"))
    limit_err = F.when(limit_n.isNull(), F.lit("invalid_limit"))
    error = F.coalesce(limit_err, metric_err, period_err)
    return queries.select(
        "*",
        limit_n.alias("limit_n"),
        params.period_hours(F.col("period")).alias("hours"),
        error.isNull().alias("valid"),
        F.when(limit_err.isNull() & metric_err.isNull(), period_err)
        .otherwise(
            F.concat_ws(
                "; ",
                limit_err,
                metric_err,
                F.when(period_err.isNotNull(), F.concat(F.lit("period "), period_err)),
            )
        )
        .alias("error"),
    )


_MINUTE_US = 60_000_000


def _ceil_us(us: Column, unit: int) -> Column:
    return -F.floor(-us / F.lit(unit)).cast("long") * F.lit(unit)


def _covering_ranges(first: str, last: str) -> Column:
    """The fewest aligned ranges that make up ``first..last``: range ``n`` of level ``k`` starts at ``n * 2^k``."""
    level = f"sequence(0, cast(log2({last} - {first} + 1) as int))"
    # At each level, a range is cut off where the rest starts or ends inside a pair of ranges.
    start, stop = f"shiftright({first} + shiftleft(1L, k) - 1, k)", f"shiftright({last} + 1, k)"
    pieces = f"""flatten(transform({level}, k -> array(
        if({start} < {stop} and {start} % 2 = 1, struct(k as level, {start} as n), null),
        if({start} < {stop} and {stop} % 2 = 1, struct(k as level, {stop} - 1 as n), null))))"""
    return F.expr(f"filter({pieces}, piece -> piece is not null)")


def answer_product_queries(queries: DataFrame, rollup: DataFrame) -> DataFrame:
    """Answer every valid request in one batch: ``(request_id, rank, product_id, count)``.

    A request's cutoff is ``trunc_second(requested_at) - hours``; rollup minutes
    are bucket starts, so ``minute >= cutoff`` equals ``minute >=
    ceil_minute(cutoff)`` and requests share answers per cutoff minute.

    Going back in time, a product's count changes only at cutoffs that have new
    views of it and holds for a range of cutoffs in between. Each such range is
    cut into aligned ranges (at most two of each length), every aligned range
    keeps its best 100 products, and a cutoff ranks those of the ranges around
    it. Rows thus grow with the stored counts and with the cutoffs, each times a
    logarithm, and not with products times cutoffs.
    """
    checked = validate_product_queries(queries).where("valid")
    cutoff = F.date_trunc("second", F.col("requested_at")) - F.make_dt_interval(hours=F.col("hours"))
    requests = checked.select(
        "request_id",
        F.col("limit_n"),
        _ceil_us(F.unix_micros(cutoff), _MINUTE_US).alias("cutoff"),
    )
    # One row per distinct minute of the span: few, whatever the number of views and requests.
    cutoffs = requests.select("cutoff").distinct()
    cutoffs = cutoffs.select("cutoff", (F.row_number().over(Window.orderBy("cutoff")) - 1).cast("long").alias("at"))
    minutes = rollup.select(F.unix_micros("minute").alias("cutoff")).distinct().withColumn("at", F.lit(None).cast("long"))
    latest = F.last("at", ignorenulls=True).over(Window.orderBy("cutoff", F.asc_nulls_last("at")))
    marks = minutes.unionByName(cutoffs).select(
        F.col("cutoff").alias("minute"), latest.alias("last"), F.col("at").isNull().alias("stored")
    )
    marks = marks.where("stored and last is not null").select("minute", "last")

    back = Window.partitionBy("product_id").orderBy(F.desc("last"))
    counts = (
        rollup.select(F.unix_micros("minute").alias("minute"), "product_id", "views")
        .join(marks, "minute")
        .groupBy("product_id", "last")
        .agg(F.sum("views").alias("views"))
        .select(
            "product_id",
            "last",
            F.sum("views").over(back.rowsBetween(Window.unboundedPreceding, 0)).alias("count"),
            (F.coalesce(F.lead("last").over(back), F.lit(-1)) + 1).alias("first"),
        )
    )
    ranges = counts.select("product_id", "count", F.explode(_covering_ranges("first", "last")).alias("range"))
    best = top_k_per_group(ranges.select("product_id", "count", "range.*"), ["level", "n"], params.MAX_LIMIT)
    around = cutoffs.select("cutoff", "at", F.explode(F.expr("sequence(0, 40)")).alias("level"))
    around = around.select("cutoff", "level", F.expr("shiftright(at, level)").alias("n"))
    found = around.join(best.drop("rank"), ["level", "n"]).select("cutoff", "product_id", "count")
    answered = top_k_per_group(found, ["cutoff"], params.MAX_LIMIT)
    return (
        requests.join(answered, "cutoff")
        .where(F.col("rank") <= F.col("limit_n"))
        .select("request_id", "rank", "product_id", F.col("count").cast("long").alias("count"))
    )


def render_top_products_json(requests: DataFrame, answers: DataFrame) -> DataFrame:
    """One JSON array of ``{"product_id", "count"}`` per request, in rank order; ``[]`` when empty."""
    grouped = answers.groupBy("request_id").agg(
        F.array_sort(F.collect_list(F.struct("rank", "product_id", "count"))).alias("rows")
    )
    items = F.transform(F.col("rows"), lambda r: F.struct(r["product_id"].alias("product_id"), r["count"].alias("count")))
    return (
        requests.select("request_id")
        .join(grouped, "request_id", "left")
        .select("request_id", F.coalesce(F.to_json(items), F.lit("[]")).alias("body"))
    )


# ------------------------------------------------------- bounded-error top-k


def _heavy_hitter_summary(counters: int):
    """Per-partition Misra-Gries summary with ``counters`` counters.

    Exact counts of the partition are cut by the ``counters + 1``-th largest
    count, which leaves every estimate at most ``n / (counters + 1)`` below its
    true value, for a partition of ``n`` rows.
    """

    def summarize(batches):
        totals: pd.Series | None = None
        for batch in batches:
            counts = batch["product_id"].value_counts(dropna=False)
            totals = counts if totals is None else totals.add(counts, fill_value=0)
        if totals is None or totals.empty:
            return
        totals = totals.sort_values(ascending=False)
        cut = totals.iloc[counters] if len(totals) > counters else 0
        kept = (totals.iloc[:counters] - cut)
        kept = kept[kept > 0]
        yield pd.DataFrame({"product_id": kept.index.astype(object), "n": kept.values.astype("int64")})

    return summarize


def top_products_approx(views: DataFrame, *, limit: int = 20, error: float = 0.001) -> DataFrame:
    """Most viewed products with counts off by at most ``error * N``.

    Each partition sends at most ``ceil(1/error)`` counters to the shuffle, no
    matter how many rows or distinct products it holds; summing the mergeable
    summaries keeps the total underestimate within ``N / (counters + 1)``.
    """
    counters = int(-(-1 // error))
    summary = views.select("product_id").mapInPandas(
        _heavy_hitter_summary(counters), "product_id string, n long"
    )
    estimates = summary.groupBy("product_id").agg(F.sum("n").alias("count"))
    ranked = rank_counts(estimates, limit)
    return ranked.select("rank", "product_id", F.col("count").alias("est"))
