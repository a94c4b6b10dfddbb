"""Quality rules: removing lines that recur across a host's documents, and leaving out documents made mostly of them.

A line shared by many documents of a host is boilerplate. Copies of one document
share lines as well, so documents with the same set of lines count as one.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.text import per_text, shingles, stored, word_hashes

_SYMBOLS = b"#*$%&|<>"
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))

# Words that a document must have, before and after lines are removed.
MIN_WORDS = 50

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _repeated_words(hashes: np.ndarray) -> int:
    """Words inside 3-word windows that occur at least twice."""
    windows = shingles(hashes, 3)
    _, inverse, counts = np.unique(windows, return_inverse=True, return_counts=True)
    repeated = np.concatenate((counts[inverse] > 1, [False, False]))
    return int((repeated | np.roll(repeated, 1) | np.roll(repeated, 2)).sum())


def line_key(words: list[bytes]) -> int:
    """Signed 64-bit hash of a line without regard to letter case (A-Z) and spacing."""
    value = xxhash.xxh64_intdigest(b" ".join(words).lower())
    return value - (value >> 63 << 64)


def measures(text: Column) -> Column:
    """Word, symbol and repetition counts of a text, its distinct ``lines`` that have a word, and a hash ``content`` of them all.

    A line has its ``hash``, its number of ``words`` (all its occurrences) and its ``places`` in the text, from 0.
    """

    def prepare():
        def one(text: bytes) -> tuple:
            words = text.split()
            joined = b"".join(words)
            raw = []
            lines: dict[int, tuple[int, list[int]]] = {}
            for place, line in enumerate(text.split(b"\n")):
                if in_line := line.split():
                    raw.append(line)
                    key = line_key(in_line)
                    n, places = lines.get(key, (0, []))
                    places.append(place)
                    lines[key] = n + len(in_line), places
            content = xxhash.xxh64_intdigest(np.array(sorted(lines), np.int64).tobytes())
            return (
                len(words),
                len(joined.translate(None, _CONTINUATION_BYTES)),
                len(text) - len(text.translate(None, _SYMBOLS)),
                len(raw) - len(set(raw)),
                _repeated_words(word_hashes(words)) if len(words) > 3 else 0,
                [(key, n, places) for key, (n, places) in lines.items()],
                content - (content >> 63 << 64),
            )

        return one

    counts = ", ".join(f"{name}: long" for name in MEASURES)
    return per_text(prepare, f"{counts}, lines: array<struct<hash: long, words: long, places: array<int>>>, content: long")(text)


def quality_rules(
    documents: DataFrame,
    host: str = "source",
    keep: list[str] | None = None,
    max_documents: int = 100,
    max_boilerplate: float = 0.8,
) -> DataFrame:
    """Judge every row of ``documents`` (``text`` and the ``host`` column).

    Returns ``doc`` (a struct of the columns ``keep``, default all), ``text`` without boilerplate lines, the measures, ``base_failed`` (under 50 words, or over half
    of them in repeated 3-word windows), ``boilerplate_words`` (words in lines
    found in more than ``max_documents`` different documents of the host) and
    ``kept``: not failed, at most ``max_boilerplate`` of the words are
    boilerplate, and 50 words are left without them. A null host is a host of its own. Null and empty texts have no
    words and fail; repeated rows are judged alike and count as one document.
    """
    judged = documents.select(F.struct(*(keep or documents.columns)).alias("doc"), F.col(host).alias("host"), "text", measures(F.col("text")).alias("m"))
    judged = stored(
        judged.select(F.monotonically_increasing_id().alias("row"), "doc", "host", "text", "m.*"), "measured-documents"
    )
    lines = judged.select("row", "host", "content", F.explode("lines").alias("line")).select("row", "host", "content", "line.*")
    frequent = (
        lines.groupBy("host", "hash", "content").agg(F.lit(1))
        .groupBy("host", "hash").count().where(F.col("count") > max_documents)
    )
    frequent = stored(frequent.select(F.col("host").alias("at"), F.col("hash").alias("boilerplate")), "frequent-lines")
    removed = (
        lines.join(frequent, F.col("host").eqNullSafe(F.col("at")) & (F.col("hash") == F.col("boilerplate")))
        .groupBy("row").agg(F.sum("words").alias("boilerplate_words"), F.flatten(F.collect_list("places")).alias("removed"))
    )
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    words = F.coalesce("boilerplate_words", F.lit(0))
    left = F.filter(F.split("text", "\n"), lambda line, i: ~F.array_contains("removed", i))
    enough = (words <= max_boilerplate * F.col("n_words")) & (F.col("n_words") - words >= MIN_WORDS)
    return judged.join(stored(removed, "boilerplate-words"), "row", "left").select(
        "doc",
        F.when(F.col("removed").isNull(), F.col("text")).otherwise(F.array_join(left, "\n")).alias("text"),
        *MEASURES,
        failed.alias("base_failed"),
        words.alias("boilerplate_words"),
        (~failed & enough).alias("kept"),
    )
