"""Finding benchmark passages in documents by winnowed word fingerprints.

Of every 9 consecutive 5-word hashes, documents and benchmark items both keep
the smallest (equal ones all), so any shared run of 13 words keeps a shared
fingerprint. Kept fingerprints are joined and each hit is extended word by word.
Items of fewer than 13 words are looked up whole.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.llm.text import alphanumeric_words, per_text, shingles, stored, word_hashes

WINDOW_WORDS = 13
GRAM_WORDS = 5
_SPREAD = WINDOW_WORDS - GRAM_WORDS

# Bits of the membership filter for benchmark fingerprints sent to every worker
# (2 MB whatever the benchmark's size; a fuller filter only lets more rows reach the join).
FILTER_BITS = 1 << 24

_GRAMS = "array<struct<hash: long, position: int, around: array<long>>>"


def _winnowed(grams: np.ndarray) -> np.ndarray:
    """Whether each hash is the smallest of some run of 9 consecutive ones."""
    if len(grams) <= _SPREAD:
        return grams == grams.min() if len(grams) else np.zeros(0, bool)
    runs = np.lib.stride_tricks.sliding_window_view(grams, _SPREAD + 1).min(axis=1)
    padded = np.concatenate((np.zeros(_SPREAD, np.uint64), runs, np.zeros(_SPREAD, np.uint64)))
    return np.lib.stride_tricks.sliding_window_view(padded, _SPREAD + 1).max(axis=1) == grams


def _grams(words: np.ndarray, size: int, chosen: np.ndarray, hashes: np.ndarray, outside: int) -> list[tuple]:
    """Chosen hashes with their positions and the 8 words before and 13 from there on."""
    padded = np.concatenate((np.full(_SPREAD, outside), words.view(np.int64), np.full(WINDOW_WORDS, outside)))
    return [(int(hashes[p].astype(np.int64)), int(p), padded[p : p + _SPREAD + WINDOW_WORDS]) for p in np.flatnonzero(chosen)]


def item_fingerprints(text: Column) -> Column:
    """``n_words`` of a benchmark item and its winnowed ``grams`` (one for the whole of a short item)."""

    def prepare():
        def one(text: bytes) -> tuple:
            words = word_hashes(alphanumeric_words(text))
            size = GRAM_WORDS if len(words) >= WINDOW_WORDS else max(1, len(words))
            hashes = shingles(words, size)
            chosen = _winnowed(hashes) if len(words) >= WINDOW_WORDS else np.ones(len(hashes), bool)
            return len(words), _grams(words, size, chosen, hashes, 0)

        return one

    return per_text(prepare, f"n_words: long, grams: {_GRAMS}")(text)


def document_fingerprints(text: Column, member_bits, short_sizes: list[int]) -> Column:
    """``n_words`` of a document and those of its ``grams`` that the benchmark may hold."""

    def prepare():
        bits = member_bits.value

        def known(hashes: np.ndarray) -> np.ndarray:
            slot = hashes % np.uint64(FILTER_BITS)
            return bits[slot >> np.uint64(6)] >> (slot & np.uint64(63)) & np.uint64(1) == 1

        def one(text: bytes) -> tuple:
            words = word_hashes(alphanumeric_words(text))
            hashes = shingles(words, GRAM_WORDS)
            found = _grams(words, GRAM_WORDS, known(hashes) & _winnowed(hashes), hashes, 1)
            for size in short_sizes:
                hashes = shingles(words, size)
                found += _grams(words, size, known(hashes), hashes, 1)
            return len(words), found

        return one

    return per_text(prepare, f"n_words: long, grams: {_GRAMS}")(text)


def _member_bits(grams: DataFrame) -> np.ndarray:
    """The membership filter: at most ``FILTER_BITS / 64`` rows reach the driver."""
    slot = F.expr(f"hash & {FILTER_BITS - 1}L")
    words = grams.select(F.shiftright(slot, 6).alias("word"), F.expr("shiftleft(1L, cast(hash & 63 as int))").alias("bit"))
    words = words.groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow()
    bits = np.zeros(FILTER_BITS // 64, np.int64)
    bits[words["word"].to_numpy()] = words["bits"].to_numpy()
    return bits.view(np.uint64)


def contamination(documents: DataFrame, benchmark: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Per row of ``documents`` (``text``): its words that lie in a benchmark window.

    A window is 13 consecutive words of an item, or a whole item of fewer words.
    Returns ``doc`` (a struct of the columns ``keep``, default all), ``n_words``,
    ``n_hit`` (words inside any occurrence of a window), ``n_items`` and ``item_ids`` (distinct items with a window found,
    sorted as strings; items without an id mark words but are not listed).
    Null and empty texts have no words and no hits, on either side; repeated
    rows are judged one by one. An empty benchmark gives zero hits.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), item_fingerprints(F.col("text")).alias("item"))
    grams = stored(
        items.select(
            "item_id", F.least("item.n_words", F.lit(WINDOW_WORDS)).alias("window"), F.explode("item.grams").alias("gram")
        ).select("item_id", "window", "gram.hash", F.col("gram.around").alias("item_around")),
        "benchmark-fingerprints",
    )
    short = [r.window for r in grams.where(F.col("window") < WINDOW_WORDS).select("window").distinct().collect()]
    member_bits = documents.sparkSession.sparkContext.broadcast(_member_bits(grams))
    scanned = documents.select(
        F.monotonically_increasing_id().alias("row"),
        F.struct(*(keep or documents.columns)).alias("doc"),
        document_fingerprints(F.col("text"), member_bits, sorted(short)).alias("scan"),
    )
    scanned = stored(scanned.select("row", "doc", "scan.*"), "document-fingerprints")

    # Equal words to the left of the fingerprint's first word, and from there on to the right.
    same = "zip_with(around, item_around, (x, y) -> x = y)"
    runs = scanned.select("row", F.explode("grams").alias("gram")).select("row", "gram.*").join(grams, "hash")
    runs = runs.withColumn("same", F.expr(same)).select(
        "row",
        "item_id",
        "window",
        "position",
        F.expr(f"array_position(reverse(slice(same, 1, {_SPREAD})) || array(false), false) - 1").alias("before"),
        F.expr(f"array_position(slice(same, {_SPREAD + 1}, {WINDOW_WORDS}) || array(false), false) - 1").alias("after"),
    )
    runs = runs.where("before + after >= window").select(
        "row", "item_id", F.expr("position - before").alias("start"), F.expr("position + after").alias("end")
    )
    earlier = Window.partitionBy("row").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    words = (
        runs.select("row", "start", "end")
        .distinct()
        .withColumn("covered", F.coalesce(F.max("end").over(earlier), F.lit(0)))
        .groupBy("row")
        .agg(F.sum(F.expr("greatest(0, end - greatest(start, covered))")).alias("n_hit"))
    )
    named = runs.groupBy("row").agg(F.array_sort(F.collect_set("item_id")).alias("item_ids"))
    return (
        scanned.select("row", "doc", "n_words")
        .join(stored(words.join(named, "row"), "contaminated-words"), "row", "left")
        .select(
            "doc",
            "n_words",
            F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
            F.coalesce(F.size("item_ids"), F.lit(0)).cast("long").alias("n_items"),
            F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
        )
    )


def is_contaminated(percent: int = 5) -> Column:
    """Whether at least ``percent`` of a document's words, and one at least, are hit."""
    return (F.col("n_hit") > 0) & (100 * F.col("n_hit") >= percent * F.col("n_words"))
