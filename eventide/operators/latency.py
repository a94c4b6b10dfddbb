"""Latency panels straight from request counts, and which instants of a panel new requests change.

Counters built from a request log have a sample at every grid instant from
their first request on. A rate over a range therefore follows from the running
totals at the range's two ends, and instants without requests in range need no
work at all: their quantile is null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.operators.metrics import DEFAULT_STEP_S, LATENCY_BUCKETS, SERIES_LABELS, quantile_of_sums

PANEL_KEYS = ("job", "endpoint")
RANGE_S = 300
COUNTS = tuple(f"c{j}" for j in range(len(LATENCY_BUCKETS)))


def _reached(samples: int) -> Column:
    """Grid indices of the ranges that begin at or before ``k`` and still gain from requests counted there."""
    return F.explode(F.sequence(F.col("k"), F.col("k") + samples - 2)).alias("k")


def changed_instants(increments: DataFrame, panel: DataFrame, *, range_s: int = RANGE_S, step_s: int = DEFAULT_STEP_S) -> DataFrame:
    """``job, endpoint, k`` of the panel's instants that new ``increments`` change.

    These are the instants with the new requests in range and, for late
    requests, later ones whose rates still depend on how many requests came before
    (``panel`` rows marked ``young``).
    """
    samples = range_s // step_s
    direct = increments.select(*PANEL_KEYS, F.explode(F.sequence(F.col("k"), F.col("k") + samples - 1)).alias("k"))
    since = increments.groupBy(*PANEL_KEYS).agg(F.min("k").alias("since"))
    later = panel.where("young").join(since, list(PANEL_KEYS)).where("k >= since").select(*PANEL_KEYS, "k")
    return direct.union(later).distinct()


def latency_panel(
    increments: DataFrame, instants: DataFrame | None = None, *, end_k: int, range_s: int = RANGE_S, step_s: int = DEFAULT_STEP_S, q: float = 0.95
) -> DataFrame:
    """``job, endpoint, k, seconds, young`` at all instants with requests in range, or only at ``instants``.

    ``increments`` counts requests per series, grid index ``k`` and latency
    bound (see ``metrics.latency_increments``), repeated keys adding up.
    ``seconds`` is the interpolated quantile of the bucket rates; a sum within one part in
    10^9 of the rank counts as reaching it. ``young`` marks rates that earlier requests would change.
    """
    samples, labels = range_s // step_s, list(SERIES_LABELS)
    wanted = increments.select(*labels, _reached(samples)).where(F.col("k") <= end_k)
    if instants is not None:
        wanted = wanted.join(instants, [*PANEL_KEYS, "k"], "left_semi")
    none = [F.lit(0).cast("long").alias(c) for c in COUNTS]
    marked = increments.select(*labels, "k", *COUNTS, F.lit(False).alias("wanted"))
    marked = marked.unionByName(wanted.select(*labels, "k", *none, F.lit(True).alias("wanted")))
    rows = marked.groupBy(*labels, "k").agg(*[F.sum(c).alias(c) for c in COUNTS], F.max("wanted").alias("wanted"))

    series = Window.partitionBy(*labels).orderBy("k")
    before = series.rangeBetween(Window.unboundedPreceding, 1 - samples)
    from_start = series.rowsBetween(Window.unboundedPreceding, 0)
    totals = rows.select(
        *labels,
        "k",
        "wanted",
        F.least(F.col("k") - F.first("k").over(from_start) + 1, F.lit(samples)).alias("n"),
        *[F.sum(c).over(from_start).alias(f"last{j}") for j, c in enumerate(COUNTS)],
        *[F.coalesce(F.sum(c).over(before), F.first(c).over(from_start)).alias(f"first{j}") for j, c in enumerate(COUNTS)],
    ).where("wanted")

    # A series has no rate at its first sample, but gets one there once an earlier request arrives.
    span = F.when(F.col("n") > 1, (F.col("n") - 1) * float(step_s))
    ahead = range_s - span
    ahead = F.when(ahead >= 1.1 * step_s, step_s / 2).otherwise(ahead)
    rates, limited = [], F.col("n") < samples
    for j in range(len(COUNTS)):
        first = F.col(f"first{j}")
        inc = F.col(f"last{j}") - first
        from_zero = span * first / F.when(inc > 0, inc)
        rate = inc * (span + F.coalesce(F.least(ahead, from_zero), ahead)) / span / float(range_s)
        rates.append(F.coalesce(rate, F.lit(0.0)).alias(f"r{j}"))
        limited = limited | F.coalesce(from_zero < ahead, F.lit(False))
    sums = totals.select(*PANEL_KEYS, "k", limited.alias("young"), *rates).groupBy(*PANEL_KEYS, "k")
    sums = sums.agg(F.max("young").alias("young"), *[F.sum(f"r{j}").alias(f"r{j}") for j in range(len(COUNTS))])
    bounds = F.array(*[F.struct(F.lit(le).alias("le"), F.col(f"r{j}").alias("rate")) for j, le in enumerate(LATENCY_BUCKETS)])
    return quantile_of_sums(sums.select(*PANEL_KEYS, "k", "young", bounds.alias("b")), q=q, tolerance=1e-9)


def every_instant(panel: DataFrame, increments: DataFrame, *, end_k: int) -> DataFrame:
    """The newest ``seconds`` at every instant from each endpoint's second sample on, null without requests in range.

    ``panel`` may hold several versions of an instant; the highest ``batch_id`` counts.
    Only instants in the panel are put in order; those between them follow from their neighbours.
    """
    keys = list(PANEL_KEYS)
    started = increments.groupBy(*keys).agg((F.min("k") + 1).alias("k")).where(F.col("k") <= end_k)
    started = started.withColumns({"seconds": F.lit(None).cast("double"), "batch_id": F.lit(-1).cast("long")})
    versions = started.select(*keys, "k", "seconds", "batch_id").unionByName(panel.select(*keys, "k", "seconds", "batch_id"))
    newest = versions.groupBy(*keys, "k").agg(F.max_by("seconds", "batch_id").alias("seconds"), F.min("batch_id").alias("oldest"))

    endpoint = Window.partitionBy(*keys).orderBy("k")
    following = F.coalesce(F.lead("k").over(endpoint), F.lit(end_k + 1))
    begun = F.min("oldest").over(endpoint.rowsBetween(Window.unboundedPreceding, 0)) == -1
    runs = newest.select(*keys, "k", "seconds", (following - 1).alias("until"), begun.alias("begun")).where("begun")
    instants = runs.select(*keys, "seconds", F.posexplode(F.sequence("k", "until")).alias("place", "k"))
    return instants.select(*keys, "k", F.when(F.col("place") == 0, F.col("seconds")).alias("seconds"))
