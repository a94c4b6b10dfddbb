"""Mixing sources to target weights with Pareto order sampling, in DataFrame operations only.

Every document is due an expected number of copies. The whole part is certain;
for the rest, documents are ranked by random odds divided by inclusion odds and
taken in that order until the source's size in words is reached. Running totals
are kept per rank interval, so no task sees a whole source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.llm.text import stored

WHITE_SPACE_WORDS = r"[^\x20\x09-\x0D]+"

# Intervals of each source's ranking; running totals restart in each.
INTERVALS = 4096


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WHITE_SPACE_WORDS)), F.lit(0)).cast("long")


def shared_by_weight(rows: DataFrame, within: list[str], total: str, weight: str, capacity: str, name: str) -> DataFrame:
    """Add ``name``: each row's part of ``total`` by ``weight``, none above its ``capacity``.

    What a full row can't take is shared again among the others. ``total`` is
    the same in all rows of a group ``within``.
    """
    order = Window.partitionBy(*within).orderBy(F.try_divide(capacity, weight), *[c for c in rows.columns if c not in within])
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    onward = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    left = F.col(total) - F.coalesce(F.sum(capacity).over(before), F.lit(0))
    rows = rows.withColumn("_level", F.try_divide(left, F.sum(weight).over(onward)))
    free = F.when(F.col(capacity) > F.col("_level") * F.col(weight), F.col("_level"))
    rows = rows.withColumn("_level", F.max(free).over(Window.partitionBy(*within)))
    part = F.coalesce(F.least(F.col(capacity), F.col("_level") * F.col(weight)), F.col(capacity))
    return rows.withColumn(name, part.cast("double")).drop("_level")


def _plan(sized: DataFrame, weights: tuple[float, ...], max_copies: int, short_chance: float) -> DataFrame:
    """Per source and length class: certain copies, the chance of one more, and the words left to that chance."""
    levels = sized.groupBy("source", "short").agg(F.sum("size").alias("level_size"))
    sources = levels.groupBy("source").agg(F.sum("level_size").alias("source_size"))
    turn = (F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1) % len(weights)
    sources = sources.select(
        "source",
        "source_size",
        F.element_at(F.array(*map(F.lit, weights)), turn + 1).alias("weight"),
        (max_copies * F.col("source_size")).alias("most"),
        F.sum("source_size").over(Window.partitionBy()).alias("all_sizes"),
    )
    sources = shared_by_weight(sources, [], "all_sizes", "weight", "most", "target")
    sources = sources.select(F.col("source").alias("of"), "source_size", "target")
    plan = levels.join(sources, F.col("source").eqNullSafe(F.col("of"))).select(
        "of",
        F.col("short").alias("of_short"),
        "source_size",
        "target",
        "level_size",
        (F.col("level_size") * F.when(F.col("short"), short_chance).otherwise(1.0)).alias("due"),
        (max_copies * F.col("level_size")).alias("most"),
    )
    plan = shared_by_weight(plan, ["of"], "target", "due", "most", "part")
    copies = F.round(F.coalesce(F.try_divide("part", "level_size"), F.lit(0.0)), 9)
    plan = plan.withColumn("whole", F.floor(copies)).withColumn("chance", copies % 1)
    source = Window.partitionBy("of")
    return plan.select(
        "of",
        "of_short",
        "source_size",
        "target",
        "whole",
        "chance",
        (F.col("target") - F.sum(F.col("whole") * F.col("level_size")).over(source)).alias("rest"),
        F.try_divide(F.sum(F.col("chance") * F.col("level_size")).over(source), "source_size").alias("mean_chance"),
    )


def _odds(chance: Column) -> Column:
    return chance / (1 - chance)


def _ranked(planned: DataFrame) -> DataFrame:
    """Add ``rank``, from 0 to 1; null where there is no chance of one more copy."""
    # u is uniform in (0, 1). Scaled by the source's mean odds, ranks spread evenly over the intervals.
    u = (F.shiftrightunsigned("key", 11) + 0.5) / float(1 << 53)
    odds = F.try_divide(_odds(u), _odds(F.col("chance"))) * _odds(F.col("mean_chance"))
    return planned.withColumn("rank", odds / (1 + odds))


def _drawn(sized: DataFrame, plan: DataFrame) -> DataFrame:
    """Where the draw of each source (``drawn_of``) ends: the ``last`` rank, key and row in order, and the row ``closing`` it."""
    ranked = _ranked(_planned(sized.where("size > 0"), plan).where("chance > 0"))
    ranked = ranked.select("row", "source", "size", "key", "rest", "rank", F.floor(F.col("rank") * INTERVALS).alias("interval"))

    earlier = Window.partitionBy("of").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    intervals = ranked.groupBy(F.col("source").alias("of"), F.col("interval").alias("at")).agg(F.sum("size").alias("size"))
    intervals = intervals.select("of", "at", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("start"))
    ahead = Window.partitionBy("source", "interval").orderBy("rank", "key", "row").rowsBetween(Window.unboundedPreceding, 0)
    ranked = ranked.withColumn("up_to", F.sum("size").over(ahead)).join(
        intervals, F.col("source").eqNullSafe(F.col("of")) & (F.col("interval") == F.col("at"))
    )
    fits = F.col("start") + F.col("up_to") <= F.col("rest")
    ranked = stored(ranked.select("row", "source", "size", "key", "rest", "rank", fits.alias("fits")), "ranked-documents")

    gaps = ranked.groupBy(F.col("source").alias("drawn_of")).agg(
        (F.first("rest") - F.coalesce(F.sum(F.when(F.col("fits"), F.col("size"))), F.lit(0))).alias("gap"),
        F.max(F.when(F.col("fits"), F.struct("rank", "key", "row"))).alias("last"),
    )
    gaps = stored(gaps, "mix-gaps")
    closing = (
        ranked.where("not fits")
        .join(gaps, F.col("source").eqNullSafe(F.col("drawn_of")))
        .withColumn("off", F.abs(F.col("size") - F.col("gap")))
        .where("off < gap")
        .groupBy("source")
        .agg(F.min(F.struct("off", "rank", "row")).alias("best"))
    )
    closed = gaps.join(closing, F.col("source").eqNullSafe(F.col("drawn_of")), "left")
    return closed.select("drawn_of", "last", F.col("best.row").alias("closing"))


def _planned(sized: DataFrame, plan: DataFrame) -> DataFrame:
    return sized.join(plan, F.col("source").eqNullSafe(F.col("of")) & (F.col("short") == F.col("of_short")))


def mix_sources(
    documents: DataFrame,
    keep: list[str] | None = None,
    weights: tuple[float, ...] = (1.0, 2.0, 3.0),
    max_copies: int = 3,
    short_words: int = 50,
    short_chance: float = 0.5,
    seed: int = 42,
) -> DataFrame:
    """How many copies of each document (``doc_id``, ``text``, ``source``) the mix takes.

    Sources in code-point order (null last, a source of its own) have the
    ``weights`` in turn and share the size of all documents, in words; a source
    is used ``max_copies`` times at most and its excess goes to the others.
    Within a source, documents of fewer than ``short_words`` words are due
    ``short_chance`` times the copies of longer ones. Once the ranked documents
    that fit are taken, the one that fills the gap best closes the source.

    Returns ``doc`` (a struct of the columns ``keep``, default all), ``size``,
    ``source_size``, ``target``, ``copies`` and ``taken`` (words, repeats
    counted). Null and empty texts have size 0 and no copies; repeated rows are
    drawn one by one; the same input gives the same mix. No rows give none.
    """
    sized = documents.select(
        F.monotonically_increasing_id().alias("row"),
        F.struct(*(keep or documents.columns)).alias("doc"),
        "source",
        word_count(F.col("text")).alias("size"),
        F.xxhash64(F.lit(seed), "doc_id", "text").alias("key"),
    )
    sized = stored(sized.withColumn("short", F.col("size") < short_words), "sized-documents")
    plan = stored(_plan(sized, weights, max_copies, short_chance), "mix-plan")
    # Documents stay where they are: what their source's draw ended with tells whether they are in it.
    drawn = _drawn(sized, plan)
    plan = stored(plan.join(drawn, F.col("of").eqNullSafe(F.col("drawn_of")), "left"), "mix-draws")
    among = (F.struct("rank", "key", "row") <= F.col("last")) | (F.col("row") == F.col("closing"))
    more = F.when((F.col("chance") > 0) & among, 1).otherwise(0)
    copies = F.when(F.col("size") > 0, F.col("whole") + more).otherwise(0).cast("long")
    mixed = _ranked(_planned(sized, plan)).withColumn("copies", copies)
    return mixed.select("doc", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"))
