"""Phrases whose words occur together more often than their parts suggest.

Frequent phrases are found by partitioning (SON). A task reads shards of texts
and mines each completely, at the share of the wanted support that the shard
has of its language's words. A phrase that is frequent overall is frequent in
at least one shard, so the union of the shards' phrases misses none. All
candidates are then counted in all texts, exactly and by their own words.

Two rounds keep the union small when shards are a tiny part of the whole and
their support falls to one: the second round mines phrases of three and more
words only where every pair of neighbouring words can be frequent overall.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.llm.filters import hash_filter, passes
from eventide.llm.text import per_text, small_batches, stored, word_hashes

# Lower-cases A-Z; punctuation and line ends become 0xFF, which UTF-8 never uses, and tabs become spaces.
_PIECES = bytes(
    0xFF if c in b".,;:!?\n\v\f\r" else 32 if c == 9 else c + 32 if 65 <= c <= 90 else c for c in range(256)
)
_END = b"\xff"
_END_HASH = word_hashes([_END])[0] >> np.uint64(32)

# A shard takes about 10 bytes a word, and phrases are sorted some millions at a time. The larger
# the shards, the higher their support and the fewer the candidates.
SHARD_WORDS = 24_000_000
PART_WORDS = 3_000_000
# Distinct phrases counted by a task before it passes them on.
COUNTED_PHRASES = 300_000


def piece_words(text: bytes) -> list[bytes]:
    """Lower-cased words between spaces and tabs, with ``0xFF`` wherever a piece of the text ends."""
    return text.translate(_PIECES).replace(_END, b" \xff ").split()


def _short(words: list[bytes]) -> np.ndarray:
    """32 bits for each word. Words that share them only add candidates."""
    return (word_hashes(words) >> np.uint64(32)).astype(np.uint32)


def _phrases(words: np.ndarray, alive: np.ndarray, size: int, lang: str) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Starts and hashes of phrases of ``size`` words whose shorter phrases are ``alive``, in parts."""
    for at in range(0, len(words), PART_WORDS):
        part = alive[at : at + PART_WORDS + 1]
        starts = np.flatnonzero(part[:PART_WORDS] if size == 1 else part[:-1] & part[1:]) + at
        out = np.full(len(starts), xxhash.xxh64_intdigest(lang, size), np.uint64)
        for i in range(size):
            out = (out ^ words[starts + i]) * np.uint64(0x9E3779B97F4A7C15)
            out ^= out >> np.uint64(32)
        yield starts, out


def _mine_shard(words: np.ndarray, lang: str, support: int, sizes: range, pairs: np.ndarray | None) -> Iterator[tuple]:
    """``hashes, counts`` of all phrases that occur ``support`` times or more in one shard.

    A phrase is tried only where both phrases that are a word shorter were frequent.
    """
    alive = words != _END_HASH
    slices = len(words) // PART_WORDS + 1
    for size in range(1, sizes[-1] + 1):
        table = np.zeros(1 << 24, bool)
        for s in range(slices if size in sizes else 0):
            hashes = [h[h % np.uint64(slices) == s] for _, h in _phrases(words, alive, size, lang)]
            values, counts = np.unique(np.concatenate(hashes), return_counts=True)
            often = counts >= support
            table[values[often] >> np.uint64(40)] = True
            yield values[often], counts[often]
        longer = np.zeros(len(words), bool)
        for starts, hashes in _phrases(words, alive, size, lang):
            if size in sizes:
                starts = starts[table[hashes >> np.uint64(40)]]
            elif size == sizes[0] - 1:
                starts = starts[passes(pairs, hashes)]
            longer[starts] = True
        alive = longer


def _candidates(texts: DataFrame, support: int, sizes: range, pairs: np.ndarray | None) -> np.ndarray:
    """A filter of all phrases of ``sizes`` words that can reach ``support``.

    Each shard reports by how much a phrase passes the most that it could
    have had unreported; the sum of these bounds limits the phrase's count.
    """

    def mine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard: dict[str, list[np.ndarray]] = {}
        totals: dict[str, int] = {}
        held = 0

        def settle() -> Iterator[pa.RecordBatch]:
            while shard:
                lang, parts = shard.popitem()
                words = np.concatenate(parts)
                parts.clear()
                size = int((words != _END_HASH).sum())
                local = max(1, -(-support * size // max(totals[lang], 1)))
                if local > 1:
                    yield pa.record_batch({"lang": [lang], "hash": pa.array([None], pa.int64()), "over": [local - 1]})
                for hashes, counts in _mine_shard(words, lang, local, sizes, pairs):
                    yield pa.record_batch(
                        {"lang": pa.repeat(lang, len(hashes)), "hash": hashes.view(np.int64), "over": counts - (local - 1)}
                    )

        for batch in batches:
            for lang, total, text in zip(*(batch[c].to_pylist() for c in ("lang", "total", "text"))):
                words = _short(piece_words(text) + [_END])
                shard.setdefault(lang, []).append(words)
                totals[lang] = total
                held += len(words)
                if held >= SHARD_WORDS:
                    yield from settle()
                    held = 0
        yield from settle()

    found = stored(texts.mapInArrow(mine, "lang string, hash long, over long"), "local-phrases")
    unreported = found.where("hash is null").groupBy("lang").agg(F.sum("over").alias("rest")).agg(F.max("rest")).first()[0] or 0
    bounds = found.where("hash is not null").groupBy("hash").agg(F.sum("over").alias("over"))
    return hash_filter(bounds.where(F.col("over") + unreported >= support))


def _counts(texts: DataFrame, sizes: range, pairs: np.ndarray | None, candidates: np.ndarray) -> DataFrame:
    """``lang, phrase, size, a``: occurrences of every candidate in all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()

        def settle() -> pa.RecordBatch:
            langs, phrases, lengths = zip(*seen) if seen else ((), (), ())
            return pa.record_batch(
                {
                    "lang": pa.array(langs, pa.string()),
                    "phrase": pa.array(phrases, pa.binary()).cast(pa.string()),
                    "size": pa.array(lengths, pa.int32()),
                    "a": pa.array(seen.values(), pa.int64()),
                }
            )

        def add(words: list[bytes], lang: str) -> None:
            hashed = _short(words)
            alive = hashed != _END_HASH
            for size in range(1, sizes[-1] + 1):
                longer = np.zeros(len(words), bool)
                for starts, hashes in _phrases(hashed, alive, size, lang):
                    known = candidates if size in sizes else pairs if size == sizes[0] - 1 else None
                    if known is not None:
                        found = passes(known, hashes)
                        starts, hashes = starts[found], hashes[found]
                    longer[starts] = True
                    if size in sizes:
                        _, first, counts = np.unique(hashes, return_index=True, return_counts=True)
                        for start, n in zip(starts[first].tolist(), counts.tolist()):
                            seen[lang, b" ".join(words[start : start + size]), size] += n
                alive = longer

        for batch in batches:
            by_lang: dict[str, list[bytes]] = {}
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
                by_lang.setdefault(lang, []).extend([*piece_words(text), _END])
            for lang, words in by_lang.items():
                add(words, lang)
            if len(seen) >= COUNTED_PHRASES:
                yield settle()
                seen.clear()
        yield settle()

    local = texts.mapInArrow(count, "lang string, phrase string, size int, a long")
    return local.groupBy("lang", "phrase", "size").agg(F.sum("a").alias("a"))


def frequent_phrases(documents: DataFrame, support: int = 100, longest: int = 5) -> tuple[DataFrame, DataFrame]:
    """Phrases of up to ``longest`` words with ``support`` occurrences or more, and words per language.

    Takes ``lang`` and ``text``; gives ``lang, phrase, size, a`` and ``lang,
    total``. Occurrences lie within pieces of a text and may overlap. A null
    language is ``und``; null texts have no words. Repeated rows count each time.
    """
    small_batches(documents.sparkSession)
    texts = documents.select(
        F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).cast("binary").alias("text")
    )
    n_words = per_text(lambda: lambda text: len(text.translate(_PIECES).replace(_END, b" ").split()), "long")
    totals = stored(texts.groupBy("lang").agg(F.sum(n_words("text")).alias("total")), "words-by-language")
    # Tasks get half a shard, so that none ends with a small rest, whose support would be low.
    shards = (totals.agg(F.sum("total")).first()[0] or 0) * 2 // SHARD_WORDS + 1
    shared_out = texts.coalesce(shards).join(totals, "lang")
    pairs, found = None, []
    for sizes in (range(1, min(longest, 2) + 1), range(3, longest + 1)):
        if sizes:
            candidates = _candidates(shared_out, support, sizes, pairs)
            counted = _counts(texts, sizes, pairs, candidates).where(F.col("a") >= support)
            found.append(stored(counted, "frequent-phrases"))
            pairs = candidates
    return reduce(DataFrame.union, found), totals


def collocations(documents: DataFrame, support: int = 100, longest: int = 5, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of two words or more of each language, strongest first.

    A phrase is cut in two where that gives the lowest ``1000 * a * n / (l *
    r)``, rounded down: ``a``, ``l`` and ``r`` count the phrase and its parts,
    ``n`` all words of the language. A phrase that occurs only inside one and
    the same longer phrase is left out. Ties go to higher ``a``, then by text.
    An empty table gives an empty result.
    """
    frequent, totals = frequent_phrases(documents, support, longest)
    words = F.split("phrase", " ")
    phrases = frequent.where("size > 1")
    shorter = phrases.where("size > 2").select(
        "lang",
        "a",
        F.explode(F.array(*[F.array_join(F.slice(words, first, F.col("size") - 1), " ") for first in (1, 2)])).alias("phrase"),
    )
    whole = phrases.join(shorter.distinct(), ["lang", "phrase", "a"], "left_anti")
    cuts = whole.select("lang", "phrase", "a", "size", F.explode(F.expr("sequence(1, size - 1)")).alias("k")).select(
        *["lang", "phrase", "a", "k"],
        F.expr("substring_index(phrase, ' ', k)").alias("first"),
        F.expr("substring_index(phrase, ' ', k - size)").alias("rest"),
    )
    part = frequent.select("lang", "phrase", "a")
    scored = (
        cuts.join(part.toDF("lang", "first", "l"), ["lang", "first"])
        .join(part.toDF("lang", "rest", "r"), ["lang", "rest"])
        .join(totals.withColumnRenamed("total", "n"), "lang")
        .withColumn("score", F.expr("1000 * a * cast(n as decimal(19, 0)) div (l * cast(r as decimal(18, 0)))"))
    )
    best = scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", F.col("cut.score").alias("score")
    )
