"""Monitoring time series: sampled counters, reset-aware rates and histogram quantiles.

* ``request_count_samples`` / ``latency_bucket_samples`` turn a request log
  into cumulative counters (and latency histogram buckets) per label set,
  sampled on a fixed grid of instants.
* ``counter_rate`` is the per-second increase of each counter series over a
  trailing range at every grid instant, aware of counter resets and
  extrapolated to the range's edges.
* ``histogram_quantile`` interpolates a quantile from summed bucket rates.

A series never holds more rows than there are grid instants in its time
span, so windows partitioned by series stay bounded however much data
arrives; every operator shuffles once on the series labels.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.functions.times import grid_instant, to_datetime

SERIES_LABELS = ("job", "instance", "endpoint", "method", "status")
# Default latency histogram bucket bounds in seconds, cumulative, +Inf last.
LATENCY_BUCKETS = (0.005, 0.01, 0.025, 0.05, 0.1, 0.25, 0.5, 1.0, 2.5, 5.0, 10.0, math.inf)
DEFAULT_STEP_S = 15


def _micros(value: dt.datetime) -> int:
    return int(to_datetime(value).replace(tzinfo=dt.timezone.utc).timestamp() * 1_000_000)


def _ceil_index(micros: Column, origin_us: int, step_us: int) -> Column:
    """Index of the first grid instant at or after ``micros``."""
    delta = micros - F.lit(origin_us)
    return (-F.floor(-delta / F.lit(step_us))).cast("long")


def _grid_runs(sparse: DataFrame, labels, measures: dict[str, str], end_k: int) -> DataFrame:
    """Cumulative values of sparse increments, each with the grid instants ``k`` to ``until`` at which it holds.

    ``sparse`` holds ``labels``, ``k`` (grid index) and increment columns.
    Each running total holds up to the next increment (or ``end_k``), so no
    dense grid has to be joined in.
    """
    w = Window.partitionBy(*labels).orderBy("k")
    return sparse.select(
        *labels,
        "k",
        F.coalesce(F.lead("k").over(w) - 1, F.lit(end_k)).alias("until"),
        *[F.sum(src).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias(dst) for dst, src in measures.items()],
    )


def _grid_samples(sparse: DataFrame, labels, measures: dict[str, str], end_k: int) -> DataFrame:
    """Expand sparse increments into cumulative values at every grid instant."""
    runs = _grid_runs(sparse, labels, measures, end_k)
    return runs.select(*labels, F.explode(F.sequence("k", "until")).alias("k"), *measures)


def request_increments(
    requests: DataFrame, *, origin, end, step_s: int = DEFAULT_STEP_S, labels=SERIES_LABELS
) -> DataFrame:
    """Requests per series and grid index ``k`` of the first instant at or after them.

    Increments are additive: those of any split of the log sum to those of
    the whole log, which is what lets a stream keep them per micro-batch.
    """
    origin_us, step_us = _micros(origin), step_s * 1_000_000
    end_k = (_micros(end) - origin_us) // step_us
    k = _ceil_index(F.unix_micros("ts"), origin_us, step_us)
    return (
        requests.groupBy(*labels, k.alias("k"))
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("k") <= end_k)
    )


def counts_from_increments(
    increments: DataFrame, *, origin, end, step_s: int = DEFAULT_STEP_S, labels=SERIES_LABELS
) -> DataFrame:
    """Cumulative counters on the grid from (possibly repeated) sparse increments."""
    origin_dt, step_us = to_datetime(origin), step_s * 1_000_000
    end_k = (_micros(end) - _micros(origin_dt)) // step_us
    sparse = increments.groupBy(*labels, "k").agg(F.sum("n").alias("n"))
    grid = _grid_samples(sparse, labels, {"value": "n"}, end_k)
    return grid.select(
        *labels, grid_instant(F.col("k"), origin_dt, step_s).alias("ts"), F.col("value").cast("double").alias("value")
    )


def request_count_samples(
    requests: DataFrame, *, origin, end, step_s: int = DEFAULT_STEP_S, labels=SERIES_LABELS, runs: bool = False
) -> DataFrame:
    """Cumulative request count per series at each instant ``origin + k*step``.

    A series starts at the first instant at or after its earliest request and
    runs through ``end``; ``value`` counts its requests with ``ts <= instant``.
    With ``runs``, instants in a row with equal values are one row, from ``ts`` through ``until``.
    """
    origin_dt, step_us = to_datetime(origin), step_s * 1_000_000
    end_k = (_micros(end) - _micros(origin_dt)) // step_us
    sparse = request_increments(requests, origin=origin, end=end, step_s=step_s, labels=labels)
    grid = (_grid_runs if runs else _grid_samples)(sparse, labels, {"value": "n"}, end_k)
    instants = [grid_instant(F.col(k), origin_dt, step_s).alias(name) for k, name in (("k", "ts"), ("until", "until")) if k in grid.columns]
    return grid.select(*labels, *instants, F.col("value").cast("double").alias("value"))


def latency_increments(
    requests: DataFrame,
    *,
    origin,
    end,
    step_s: int = DEFAULT_STEP_S,
    buckets=LATENCY_BUCKETS,
    labels=SERIES_LABELS,
) -> DataFrame:
    """Requests per series, grid index ``k`` and latency bucket (``c0``, ``c1``, ... as in ``buckets``); additive."""
    origin_us = _micros(to_datetime(origin))
    end_k = (_micros(end) - origin_us) // (step_s * 1_000_000)
    k = _ceil_index(F.unix_micros("ts"), origin_us, step_s * 1_000_000)
    per_bound = [
        (F.count_if(F.col("duration_s") <= F.lit(le)) if math.isfinite(le) else F.count(F.lit(1))).alias(f"c{j}")
        for j, le in enumerate(buckets)
    ]
    return requests.groupBy(*labels, k.alias("k")).agg(*per_bound).where(F.col("k") <= end_k)


def buckets_from_increments(
    increments: DataFrame,
    *,
    origin,
    end,
    step_s: int = DEFAULT_STEP_S,
    buckets=LATENCY_BUCKETS,
    labels=SERIES_LABELS,
) -> DataFrame:
    """Cumulative latency histogram per series, bound ``le`` and grid instant, from increments unique in series and ``k``."""
    origin_dt = to_datetime(origin)
    end_k = (_micros(end) - _micros(origin_dt)) // (step_s * 1_000_000)
    grid = _grid_samples(increments, labels, {f"v{j}": f"c{j}" for j in range(len(buckets))}, end_k)
    pairs = F.array(*[F.struct(F.lit(le).alias("le"), F.col(f"v{j}").alias("value")) for j, le in enumerate(buckets)])
    return grid.select(
        *labels, grid_instant(F.col("k"), origin_dt, step_s).alias("ts"), F.inline(pairs)
    ).select(*labels, "le", "ts", F.col("value").cast("double").alias("value"))


def latency_bucket_samples(requests: DataFrame, **grid) -> DataFrame:
    """Cumulative latency histogram per series, bound ``le`` and grid instant.

    ``value`` counts the series' requests with ``ts <= instant`` and
    ``duration_s <= le``; the +Inf bucket equals the request count. ``grid`` is
    that of ``latency_increments``.
    """
    return buckets_from_increments(latency_increments(requests, **grid), **grid)


def counter_rate(
    samples: DataFrame,
    *,
    labels,
    origin,
    range_s: int = 60,
    step_s: int = DEFAULT_STEP_S,
) -> DataFrame:
    """Reset-aware, extrapolated per-second increase of counter series.

    For each series and instant ``t = origin + k*step`` with at least two
    samples in ``(t - range, t]``: ``inc = last - first`` plus the earlier
    value at each decrease; the covered span is extended towards the range's
    edges by the gaps to them, each replaced by half the average sample
    interval when it is at least 1.1 times that interval, and the head
    never reaches before the counter's extrapolated zero. Exact repeated
    samples count once.

    Each sample is sent to the ``range / step`` instants whose range holds it,
    then grouped per series and instant.
    """
    origin_us = _micros(origin)
    step_us, range_us = step_s * 1_000_000, range_s * 1_000_000
    # Floating-point labels (bucket bounds) travel as text: grouping on a
    # double normalises it, which hides that the aggregation below is already
    # partitioned by the window's keys and would add a shuffle.
    floats = [l for l in labels if isinstance(samples.schema[l].dataType, (T.DoubleType, T.FloatType))]
    samples = samples.select(
        *[(F.col(c).cast("string") if c in floats else F.col(c)).alias(c) for c in samples.columns]
    )
    order = Window.partitionBy(*labels).orderBy("ts", "value")
    us = F.unix_micros("ts")
    with_prev = samples.select(
        *labels,
        "ts",
        "value",
        us.alias("us"),
        F.lag("ts").over(order).alias("prev_ts"),
        F.lag("value").over(order).alias("prev_value"),
    ).where(F.col("prev_ts").isNull() | (F.col("prev_ts") != F.col("ts")))
    k_first = _ceil_index(F.col("us"), origin_us, step_us)
    k_last = _ceil_index(F.col("us") + F.lit(range_us), origin_us, step_us) - 1
    spread = with_prev.select(
        *labels, "us", "value", "prev_ts", "prev_value", F.explode(F.sequence(k_first, k_last)).alias("k")
    )
    t_us = F.lit(origin_us) + F.col("k") * F.lit(step_us)
    prev_inside = F.unix_micros("prev_ts") > t_us - F.lit(range_us)
    reset = F.when(prev_inside & (F.col("value") < F.col("prev_value")), F.col("prev_value")).otherwise(F.lit(0.0))
    grouped = spread.groupBy(*labels, "k").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("us").alias("first_us"),
        F.max("us").alias("last_us"),
        F.min_by("value", "us").alias("first"),
        F.max_by("value", "us").alias("last"),
        F.sum(reset).alias("resets"),
    )
    t_s = (F.lit(origin_us) + F.col("k") * F.lit(step_us)) / F.lit(1e6)
    first_s, last_s = F.col("first_us") / F.lit(1e6), F.col("last_us") / F.lit(1e6)
    inc = F.col("last") - F.col("first") + F.col("resets")
    span = last_s - first_s
    avg = span / (F.col("n") - 1)
    head = first_s - (t_s - F.lit(float(range_s)))
    tail = t_s - last_s
    head = F.when(head >= avg * 1.1, avg / 2).otherwise(head)
    tail = F.when(tail >= avg * 1.1, avg / 2).otherwise(tail)
    head = F.when(inc > 0, F.least(head, span * F.col("first") / inc)).otherwise(head)
    rate = inc * (span + head + tail) / span / F.lit(float(range_s))
    return grouped.where(F.col("n") >= 2).select(
        *[(F.col(l).cast("double") if l in floats else F.col(l)).alias(l) for l in labels],
        F.timestamp_micros(F.lit(origin_us) + F.col("k") * F.lit(step_us)).alias("ts"),
        rate.alias("rate"),
    )


def grid_counter_rate(
    counters: DataFrame, *, labels, range_s: int = 60, step_s: int = DEFAULT_STEP_S
) -> DataFrame:
    """:func:`counter_rate` for counters sampled on every grid instant, without gaps.

    Counters built by :func:`request_count_samples` have one sample per
    instant from their first through the end, so the samples in
    ``(t - range, t]`` are exactly the last ``range / step`` of the
    series: a sliding window replaces sending each sample to every instant.
    Rates are given at the sample instants; resets are handled as in
    :func:`counter_rate`.

    A row may stand for a run of equal samples, from ``ts`` through ``until``. Once
    a value has filled the range its rate stays the same, so the rest of a run is
    one row in the window too, and series are put in order before they are spread over the grid.
    """
    rows, step_us = range_s // step_s, step_s * 1_000_000
    if "until" in counters.columns:
        us, until = F.unix_micros("ts"), F.unix_micros("until")
        starts = F.sequence(us, F.least(until, us + (rows - 1) * step_us), F.lit(step_us))
        samples = counters.select(*labels, "value", until.alias("until_us"), F.posexplode(starts).alias("place", "us"))
        last_us = F.when(F.col("place") == rows - 1, F.col("until_us")).otherwise(F.col("us"))
        samples = samples.select(*labels, "us", "value", last_us.alias("until_us"))
    else:
        samples = counters.select(*labels, F.unix_micros("ts").alias("us"), "value", F.unix_micros("ts").alias("until_us"))
    w = Window.partitionBy(*labels).orderBy("us")
    frame = w.rowsBetween(-(rows - 1), 0)
    previous = F.lag("value").over(w)
    with_reset = samples.select(
        "*", F.when(previous > F.col("value"), previous).otherwise(F.lit(0.0)).alias("reset")
    )
    framed = with_reset.select(
        *labels,
        "us",
        "until_us",
        F.count(F.lit(1)).over(frame).alias("n"),
        F.first("value").over(frame).alias("first"),
        F.col("value").alias("last"),
        F.sum("reset").over(w.rowsBetween(-(rows - 2), 0)).alias("resets"),
    )
    t_s = F.col("us") / F.lit(1e6)
    first_s = (F.col("us") - (F.col("n") - 1) * step_us) / F.lit(1e6)
    inc = F.col("last") - F.col("first") + F.col("resets")
    span = t_s - first_s
    avg = span / (F.col("n") - 1)
    head = first_s - (t_s - F.lit(float(range_s)))
    head = F.when(head >= avg * 1.1, avg / 2).otherwise(head)
    head = F.when(inc > 0, F.least(head, span * F.col("first") / inc)).otherwise(head)
    rate = inc * (span + head) / span / F.lit(float(range_s))
    rated = framed.where(F.col("n") >= 2).select(*labels, "us", "until_us", rate.alias("rate"))
    instants = F.explode(F.sequence("us", "until_us", F.lit(step_us))).alias("us")
    return rated.select(*labels, instants, "rate").select(*labels, F.timestamp_micros("us").alias("ts"), "rate")


def histogram_quantile(bucket_rates: DataFrame, *, by, q: float = 0.95) -> DataFrame:
    """Interpolated ``q`` quantile per group from bucket rates ``(by..., ts, le, rate)``.

    Rates are summed per bound, made non-decreasing in ``le``, and the first
    bucket holding rank ``q * count(+Inf)`` is interpolated linearly from the
    previous bound (0 for the first). Landing in the +Inf bucket gives the
    highest finite bound; a group without observations gives NULL. Each group
    holds one entry per bucket bound, so it is small and bounded.
    """
    # One shuffle on (by, ts) serves both aggregations; a group holds one rate
    # per series and bucket bound of one endpoint and instant.
    summed = bucket_rates.repartition(*by, "ts").groupBy(*by, "ts", "le").agg(F.sum("rate").alias("rate"))
    grouped = summed.groupBy(*by, "ts").agg(F.array_sort(F.collect_list(F.struct("le", "rate"))).alias("b"))
    return quantile_of_sums(grouped, q=q).select(*by, "ts", "seconds")


def quantile_of_sums(grouped: DataFrame, *, q: float, tolerance: float = 0.0) -> DataFrame:
    """Replace ``b``, the sorted ``le`` and ``rate`` of a group's buckets, by ``seconds``, their ``q`` quantile.

    A bucket within the part ``tolerance`` of the rank counts as reaching it.
    """
    others = [c for c in grouped.columns if c != "b"]
    # Running maximum so counts never fall as le grows.
    mono = F.aggregate(
        F.col("b"),
        F.array().cast("array<struct<le:double,rate:double>>"),
        lambda acc, x: F.concat(
            acc,
            F.array(
                F.struct(
                    x["le"].alias("le"),
                    F.greatest(x["rate"], F.coalesce(F.try_element_at(acc, F.lit(-1))["rate"], x["rate"])).alias("rate"),
                )
            ),
        ),
    )
    staged = grouped.select(*others, mono.alias("b"))
    inf_count = F.try_element_at(F.filter(F.col("b"), lambda x: x["le"] == F.lit(math.inf)), F.lit(1))["rate"]
    staged = staged.select(*others, "b", (inf_count * F.lit(q)).alias("rank"), inf_count.alias("total"))
    idx = F.array_position(F.transform(F.col("b"), lambda x: x["rate"] >= F.col("rank") * (1 - tolerance)), True).cast("int")
    hit = F.try_element_at(F.col("b"), idx)
    prev = F.when(idx > 1, F.try_element_at(F.col("b"), idx - 1))
    lo = F.coalesce(prev["le"], F.lit(0.0))
    below = F.coalesce(prev["rate"], F.lit(0.0))
    finite = F.filter(F.col("b"), lambda x: x["le"] < F.lit(math.inf))
    highest_finite = F.try_element_at(finite, F.lit(-1))["le"]
    seconds = (
        F.when(F.col("total").isNull() | (F.col("total") <= 0), F.lit(None).cast("double"))
        .when(hit["le"] == F.lit(math.inf), highest_finite)
        .otherwise(lo + (hit["le"] - lo) * (F.col("rank") - below) / (hit["rate"] - below))
    )
    return staged.select(*others, seconds.alias("seconds"))


def processed_rate(write_log: DataFrame, *, origin, range_s: int = 60, step_s: int = DEFAULT_STEP_S) -> DataFrame:
    """Rows stored per second per worker and kind over a trailing range.

    A replayed batch (same worker, kind and batch id) counts once, at its
    earliest commit time; batches storing 0 rows still give an instant a row.
    """
    origin_us = _micros(origin)
    step_us, range_us = step_s * 1_000_000, range_s * 1_000_000
    batches = write_log.groupBy("worker", "kind", "batch_id").agg(
        F.min(F.unix_micros("ts")).alias("us"), F.min_by("written", "ts").alias("written")
    )
    k_first = _ceil_index(F.col("us"), origin_us, step_us)
    k_last = _ceil_index(F.col("us") + F.lit(range_us), origin_us, step_us) - 1
    spread = batches.select("worker", "kind", "written", F.explode(F.sequence(k_first, k_last)).alias("k"))
    return spread.groupBy("worker", "kind", "k").agg((F.sum("written") / F.lit(float(range_s))).alias("rate")).select(
        "worker", "kind", F.timestamp_micros(F.lit(origin_us) + F.col("k") * F.lit(step_us)).alias("ts"), "rate"
    )


def latency_p95_by_window(
    requests: DataFrame, *, origin, window_s: int = 300, accuracy: int = 1_000, q: float = 0.95
) -> DataFrame:
    """Approximate ``q`` quantile of raw durations per job, endpoint and window.

    ``percentile_approx`` is a mergeable sketch, so each task pre-aggregates
    its share of a hot endpoint before the shuffle; its rank error is at most
    ``1 / accuracy`` (0.1 % by default, ten times inside a 1 % budget) and its
    size grows with ``accuracy``, which matters with many small groups.
    """
    origin_us = _micros(origin)
    win_us = window_s * 1_000_000
    start = F.lit(origin_us) + F.floor((F.unix_micros("ts") - F.lit(origin_us)) / F.lit(win_us)).cast("long") * F.lit(win_us)
    return requests.groupBy("job", "endpoint", F.timestamp_micros(start).alias("window_start")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.percentile_approx("duration_s", q, accuracy).alias("p95_s"),
    )
