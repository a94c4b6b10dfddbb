"""Removing lines that repeat, exactly or nearly, across a corpus.

Lines are normalised to their lower-cased words. Equal ones are one line;
different ones are linked if their edit similarity is high enough. To meet for
that, they must share one of eight keys, each a pair of adjacent words drawn from
the line by hash (MinHash), and be close in length and SimHash fingerprints; lines
that share a single key must be closer. Long words are drawn more often, as they
are rarer and weigh more in edits. One fingerprint is of the words and one of the word
pairs: lines of a language have many words in common, but few pairs. Of each
connected group the first occurrence stays.

Keys are first sorted with nothing but a fingerprint and the length. Only lines that are
close to another one there, and texts to change, leave the tasks that read them: filters of
fixed size tell which. The joins that follow are exact, so what a filter lets through only costs time.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.components import connected_groups
from eventide.llm.filters import hash_filter, passes
from eventide.llm.text import alphanumeric_words, stored, word_hashes

# Differing bits of fingerprints up to which lines are compared by edits. Lines
# with a fifth of their words replaced differ in 9 bits on average, and 1 % of them in more than 17.
MAX_BITS = 18

# The same for lines that share only one key. Unrelated lines differ in 32 bits on average, and one pair in 30 million in so few.
MAX_BITS_ONE_KEY = 11

# The same for both fingerprints of word pairs together, 128 bits. Similar lines differ in 18 of them, and two in a thousand in
# more than 43; lines that only have usual words in common differ in some 60.
MAX_PAIR_BITS = 43
PAIR_BITS = ["pair_bits_1", "pair_bits_2"]

# Keys of a line, and the power of a word pair's length by which it is drawn more often.
KEYS = 8
LENGTH_POWER = 3

# Lines on each side that a line is compared with before the join.
NEIGHBOURS = 16

# Words of a text whose hashes are counted bit by bit at a time, as far as lines allow.
WORDS_AT_ONCE = 1 << 16

# Characters after which a comparison ends if too many edits are certain.
STEPS_BETWEEN_CHECKS = 64

# Characters from which on counting shared runs of three takes less time than starting to compare.
LONG_LINE = 2_000

# Rows of lines and blocks that are compared at a time.
ROWS_AT_ONCE = 50_000

_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))

# The lowest bit of each byte of a 64-bit number.
_LOW_BITS = 0x0101010101010101


def line_fingerprints(text: Column, min_words: int) -> Column:
    """Each different line with a word, where it first stands: ``place`` (from 0), exact hash ``line``, SimHash ``bits``, ``size`` in characters, ``keys``.

    ``PAIR_BITS`` are SimHash fingerprints of its pairs of adjacent words.

    Lines of fewer than ``min_words`` words have no keys.
    """
    return _read_lines(text, min_words)["found"]


def _read_lines(text: Column, min_words: int) -> Column:
    """``found``, the ``line_fingerprints`` of a text, and ``repeats``, the places of lines equal to an earlier one in it."""
    names = ["place", "line", "bits", "size", "keys", *PAIR_BITS]
    types = ["int", "long", "long", "long", "array<int>", *("long" for _ in PAIR_BITS)]
    fingerprints = ", ".join(f"{name}: {kind}" for name, kind in zip(names, types))

    def apply(texts: pa.Array) -> pa.Array:
        places, exact, sizes, ends, repeats, repeat_ends = [], [], [], [0], [], [0]
        words, starts, counted = [], [], []

        def count():
            counted.append(_run_fingerprints(words, starts, min_words))
            words.clear()
            starts.clear()

        for text in texts.cast(pa.binary()):
            seen = set()
            for place, line in enumerate((text.as_py() or b"").split(b"\n")):
                found = alphanumeric_words(line)
                joined = b" ".join(found)
                if joined in seen:
                    repeats.append(place)
                elif found:
                    seen.add(joined)
                    places.append(place)
                    exact.append(xxhash.xxh64_intdigest(joined))
                    sizes.append(len(joined) if joined.isascii() else len(joined.translate(None, _CONTINUATION_BYTES)))
                    starts.append(len(words))
                    words += found
                    if len(words) > WORDS_AT_ONCE:
                        count()
            ends.append(len(places))
            repeat_ends.append(len(repeats))
        count()
        bits, keys, has_keys, *pair_bits = map(np.concatenate, zip(*counted))
        keys = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *KEYS * has_keys]), pa.int32()), pa.array(keys[has_keys].ravel()))
        columns = [pa.array(places, pa.int32()), pa.array(np.array(exact, np.uint64).view(np.int64)), pa.array(bits)]
        columns += [pa.array(sizes, pa.int64()), keys, *map(pa.array, pair_bits)]
        found = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(columns, names))
        repeats = pa.ListArray.from_arrays(pa.array(repeat_ends, pa.int32()), pa.array(repeats, pa.int32()))
        return pa.StructArray.from_arrays([found, repeats], ["found", "repeats"])

    return F.arrow_udf(apply, f"found: array<struct<{fingerprints}>>, repeats: array<int>")(text)


def _run_fingerprints(words: list[bytes], starts: list[int], min_words: int) -> list[np.ndarray]:
    """For each run of ``words``: SimHash bits, ``KEYS`` keys, whether it is long enough to have them, and each of the ``PAIR_BITS``."""
    if not starts:
        return [np.zeros(0, np.int64), np.zeros((0, KEYS), np.int32), np.zeros(0, bool), *(np.zeros(0, np.int64) for _ in PAIR_BITS)]
    hashes = word_hashes(words)
    pairs = pairs_of_runs(hashes, starts)
    return [
        majority_bits_of_runs(hashes, starts),
        drawn_pairs_of_runs(words, pairs, starts),
        np.diff(starts, append=len(words)) >= min_words,
        *(majority_bits_of_runs(mixed_anew(pairs, k), starts) for k in range(KEYS + 1, KEYS + 1 + len(PAIR_BITS))),
    ]


def pairs_of_runs(hashes: np.ndarray, starts: list[int]) -> np.ndarray:
    """A hash of each word and the next one of its run; the last word of a run also counts as a pair."""
    following = np.roll(hashes, -1)
    following[np.array([*starts[1:], len(hashes)]) - 1] = 0
    pairs = hashes * np.uint64(0x9E3779B97F4A7C15) + following
    return pairs ^ pairs >> np.uint64(29)


def mixed_anew(hashes: np.ndarray, k: int) -> np.ndarray:
    """Other hashes of the same things, different for every ``k``."""
    mixed = (hashes + np.uint64(k * 0x632BE59BD9B4E019 % 2**64)) * np.uint64(0xBF58476D1CE4E5B9)
    return (mixed ^ mixed >> np.uint64(32)) * np.uint64(0x94D049BB133111EB)


def drawn_pairs_of_runs(words: list[bytes], pairs: np.ndarray, starts: list[int]) -> np.ndarray:
    """``KEYS`` hashes of 32 bits drawn from the ``pairs_of_runs`` of each run, a row for each."""
    sizes = np.fromiter(map(len, words), np.float64, len(words))
    more = np.roll(sizes, -1)
    more[np.array([*starts[1:], len(words)]) - 1] = 0
    weights = -((sizes + more) ** -LENGTH_POWER)
    drawn = []
    for k in range(1, KEYS + 1):
        # Exponential times at which pairs come up, sooner the longer they are: the first one's time serves as its hash.
        times = np.log(((mixed_anew(pairs, k) >> np.uint64(11)).astype(np.float64) + 1) * 2.0**-53) * weights
        drawn.append(mixed_anew(np.minimum.reduceat(times, starts).view(np.uint64), k) >> np.uint64(32))
    return np.stack(drawn, axis=1).astype(np.uint32).view(np.int32)


def majority_bits_of_runs(hashes: np.ndarray, starts: list[int]) -> np.ndarray:
    """``majority_bits`` of each run of ``hashes`` that begins at one of ``starts`` and ends before the next."""
    # Every eighth bit of a hash adds to a byte of its own. Parts of 255 words can't overflow one.
    parts = np.union1d(starts, np.arange(0, len(hashes), 255))
    ones = np.stack([np.add.reduceat(hashes >> np.uint64(k) & np.uint64(_LOW_BITS), parts).view(np.uint8) for k in range(8)], axis=1)
    ones = np.add.reduceat(ones.reshape(-1, 64), np.searchsorted(parts, starts), axis=0, dtype=np.uint32)
    sizes = np.diff(starts, append=len(hashes))
    return np.packbits(2 * ones > sizes[:, None], axis=1, bitorder="little").view(np.int64)[:, 0]


def _equal_bytes(unequal: str) -> str:
    """SQL for how many of the eight bytes of ``unequal``, the XOR of two numbers, are zero."""
    for shift in (4, 2, 1):
        unequal = f"({unequal} | shiftrightunsigned({unequal}, {shift}))"
    return f"(8 - bit_count({unequal} & {_LOW_BITS}L))"


def _in_filter(hashes: DataFrame) -> Callable[..., Column]:
    """A function from a column of hashes to whether each may be in ``hash`` of ``hashes``."""
    bits = hash_filter(hashes)

    def apply(column: pa.Array) -> pa.Array:
        return pa.array(passes(bits, column.to_numpy(zero_copy_only=False).view(np.uint64)))

    return F.arrow_udf(apply, "boolean")


def _meeting_keys(lines: DataFrame, min_similarity: float) -> Column:
    """The column ``keys`` without most of the keys under which no other of ``lines`` is close in bits and size."""
    sent = lines.select(F.explode(F.array_distinct("keys")).alias("key"), "size", "bits")
    sent = sent.select(F.expr("shiftleft(cast(key as long), 32) | size").alias("key_and_size"), "bits")
    dealt = sent.repartition(F.shiftright("key_and_size", 32)).sortWithinPartitions("key_and_size")
    bits = hash_filter(dealt.mapInArrow(partial(_close_under_keys, min_similarity=min_similarity), "hash long"))

    def apply(keys: pa.Array, of_lines: pa.Array) -> pa.Array:
        counts = keys.value_lengths().fill_null(0).to_numpy()
        flat = keys.flatten()
        chosen = passes(bits, _key_hashes(flat.to_numpy().astype(np.int64), np.repeat(of_lines.to_numpy(), counts)))
        offsets = np.concatenate([[0], np.cumsum(chosen)])[np.concatenate([[0], np.cumsum(counts)])]
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), flat.filter(pa.array(chosen)).cast(pa.int64()))

    return F.arrow_udf(apply, "array<long>")("keys", "bits")


def _key_hashes(keys: np.ndarray, bits: np.ndarray) -> np.ndarray:
    return mixed_anew(bits.view(np.uint64) ^ mixed_anew(keys.view(np.uint64), 1), 2)


def _close_under_keys(batches: Iterator[pa.RecordBatch], min_similarity: float) -> Iterator[pa.RecordBatch]:
    """``_key_hashes`` of rows (key and size in one number, bits), sorted, that are close to another of their key.

    Each is compared with its ``NEIGHBOURS`` on both sides; where more are close in size, it counts as close.
    """
    reach, rows, decided = NEIGHBOURS + 1, np.zeros((2, 0), np.int64), 0
    for _, new in _larger(batches):
        if new is not None:
            rows = np.concatenate([rows, new[:2]], axis=1)
        key, size, bits = rows[0] >> 32, rows[0] & 0xFFFFFFFF, rows[1]
        stays = np.zeros(len(key), bool)
        for step in range(1, reach + 1):
            close = (key[step:] == key[:-step]) & (size[:-step] >= min_similarity * size[step:] - 1e-9)
            if step < reach:
                close &= np.bitwise_count((bits[step:] ^ bits[:-step]).view(np.uint64)) <= MAX_BITS
            stays[step:] |= close
            stays[:-step] |= close
        end = len(key) if new is None else max(decided, len(key) - reach)
        chosen = np.flatnonzero(stays[decided:end]) + decided
        yield pa.record_batch([_key_hashes(key[chosen], bits[chosen]).view(np.int64)], ["hash"])
        rows, decided = rows[:, max(0, end - reach) :], min(end, reach)


def _sharing_keys(lines: DataFrame, min_similarity: float = 0.8) -> DataFrame:
    """Rows of distinct lines (``line``, ``bits``, ``size``, ``keys``, ``times``) for each ``key`` where others may be close.

    Lines are also told apart by those of the ``PAIR_BITS`` that they have.

    ``marks`` holds a byte of each key of the line, ``usual`` is the most frequent line with this key and ``before`` a
    close one just before it in order of frequency; null if there is none.
    """
    marks = F.expr("aggregate(keys, 0L, (all, key) -> shiftleft(all, 8) | (key & 255))").alias("marks")
    columns = ["bits", "line", "size", "marks", *(name for name in PAIR_BITS if name in lines.columns)]
    sent = lines.where("size(keys) > 0").select("*", marks).select(_meeting_keys(lines, min_similarity).alias("keys"), *columns, "times")
    sent = sent.select(F.explode(F.array_distinct("keys")).alias("key"), *columns, "times")
    dealt = sent.repartition("key").sortWithinPartitions("key", F.desc("times"), "bits", "line")
    return dealt.select("key", *columns).mapInArrow(
        partial(_with_close_ones, min_similarity=min_similarity),
        ", ".join(f"{name} long" for name in ["key", *columns, "usual", "before"]),
    )


def _with_close_ones(batches: Iterator[pa.RecordBatch], min_similarity: float = 0.8) -> Iterator[pa.RecordBatch]:
    """Leave out rows that are not close, in bits and size, to any other of their key.

    Rows come sorted by key. Each is compared with its ``NEIGHBOURS`` on both
    sides; where a key has rows beyond them, it stays for the join to decide.
    """
    reach = NEIGHBOURS + 1

    def near(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        unequal = (a[3] ^ b[3]).view(np.uint64)
        for shift in (4, 2, 1):
            unequal = unequal | unequal >> np.uint64(shift)
        one_key = np.bitwise_count(unequal & np.uint64(_LOW_BITS)) > KEYS - 2
        bits = np.bitwise_count((a[0] ^ b[0]).view(np.uint64)) <= np.where(one_key, min(MAX_BITS, MAX_BITS_ONE_KEY), MAX_BITS)
        bits &= np.bitwise_count((a[4:] ^ b[4:]).view(np.uint64)).sum(axis=0) <= MAX_PAIR_BITS
        return bits & (np.minimum(a[2], b[2]) >= min_similarity * np.maximum(a[2], b[2]) - 1e-9)

    # Columns are key, bits, line, size, marks and any bits of pairs, and all but the key again for the first row of the key.
    rows, decided = None, 0
    for names, new in _larger(batches):
        if rows is None:
            rows = new
        elif new is not None:
            rows = np.concatenate([rows, new], axis=1)
        if rows is None or not rows.shape[1]:
            continue
        key, line, own = rows[0], rows[2], len(names)
        # The first row of each key, which may have come long before these.
        first = np.maximum.accumulate(np.where(np.diff(key, prepend=~key[0]) != 0, np.arange(len(key)), 0))
        rows[own:] = rows[own:, first]
        before, stays = line.copy(), np.zeros(len(key), bool)
        for step in range(reach, 0, -1):
            close = key[step:] == key[:-step]
            if step < reach:
                close &= near(rows[1:own, step:], rows[1:own, :-step])
                before[step:][close] = line[:-step][close]
            stays[step:] |= close
            stays[:-step] |= close
        end = len(key) if new is None else max(decided, len(key) - reach)
        chosen = np.flatnonzero(stays[decided:end]) + decided
        usual = rows[own + 1]
        usual_close = near(rows[1:own], rows[own:]) & (usual != line)
        yield pa.RecordBatch.from_arrays(
            [
                *(pa.array(column[chosen]) for column in rows[:own]),
                pa.array(usual[chosen], mask=~usual_close[chosen]),
                pa.array(before[chosen], mask=(before == line)[chosen]),
            ],
            [*names, "usual", "before"],
        )
        rows, decided = rows[:, max(0, end - reach) :], min(end, reach)


def _larger(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[str], np.ndarray | None]]:
    """Names of the columns, and of some ``ROWS_AT_ONCE`` rows all columns and then all but the first again; None at the end."""
    held, size, names = [], 0, []
    for batch in batches:
        columns, names = [column.to_numpy() for column in batch.columns], batch.schema.names
        held.append(np.stack(columns + columns[1:]))
        size += len(batch)
        if size >= ROWS_AT_ONCE:
            yield names, np.concatenate(held, axis=1)
            held, size = [], 0
    if held:
        yield names, np.concatenate(held, axis=1)
    yield names, None


def _first_pairs(sent: DataFrame) -> DataFrame:
    """Close pairs ``a``, ``b`` of each line with the usual line and the one before it, at most two for a row."""
    pairs = sent.select("line", F.explode(F.array("usual", "before")).alias("other")).where("other is not null")
    return pairs.select(F.least("line", "other").alias("a"), F.greatest("line", "other").alias("b")).distinct()


def _pairs_between_groups(sent: DataFrame, groups: DataFrame, min_similarity: float = 0.8) -> DataFrame:
    """All pairs ``a``, ``b`` of close lines that share a key and that ``groups`` (``node``, ``root``) doesn't join, each once."""
    sent = sent.join(groups, F.col("line") == F.col("node"), "left")
    pair_bits = [name for name in PAIR_BITS if name in sent.columns]
    sent = sent.select("line", "bits", "size", "marks", *pair_bits, "key", F.coalesce("root", "line").alias("root"))
    a, b = sent.alias("a"), sent.alias("b")
    meet = (F.col("a.key") == F.col("b.key")) & (F.col("a.line") < F.col("b.line")) & (F.col("a.root") != F.col("b.root"))
    sizes = F.least("a.size", "b.size") >= min_similarity * F.greatest("a.size", "b.size") - 1e-9
    one_key = F.expr(f"{_equal_bytes('(a.marks ^ b.marks)')} < 2")
    allowed = F.when(one_key, min(MAX_BITS, MAX_BITS_ONE_KEY)).otherwise(MAX_BITS)
    near = (F.bit_count(F.col("a.bits").bitwiseXOR(F.col("b.bits"))) <= allowed) & sizes
    if pair_bits:
        near &= sum(F.bit_count(F.col(f"a.{name}").bitwiseXOR(F.col(f"b.{name}"))) for name in pair_bits) <= MAX_PAIR_BITS
    return a.join(b, meet & near).select(F.col("a.line").alias("a"), F.col("b.line").alias("b")).distinct()


def _alike(pairs: DataFrame, lines: DataFrame, read: DataFrame, min_similarity: float) -> DataFrame:
    """The ``pairs`` of lines whose edit similarity is high enough, by the texts of their first occurrences."""
    members = pairs.select(F.explode(F.array("a", "b")).alias("line")).distinct()
    members = stored(lines.join(members, "line").select("line", "row", "place"), "lines-to-compare")
    bits = hash_filter(members.select(F.xxhash64("row", "place").alias("hash")))

    def standing_at(texts: pa.Array, places: pa.Array, hashes: pa.Array) -> pa.Array:
        chosen = passes(bits, hashes.flatten().to_numpy(zero_copy_only=False).view(np.uint64))
        ends = np.cumsum(places.value_lengths().fill_null(0).to_numpy())
        places, found = places.flatten().to_numpy(), []
        for text, start, end in zip(texts, [0, *ends], ends):
            at = places[start:end][chosen[start:end]].tolist()
            split = text.as_py().split("\n") if at else []
            found.append([{"place": p, "words": b" ".join(alphanumeric_words(split[p].encode())).decode()} for p in at])
        return pa.array(found, pa.list_(pa.struct({"place": pa.int32(), "words": pa.string()})))

    hashes = F.transform("found.place", lambda place: F.xxhash64("row", place))
    picked = F.arrow_udf(standing_at, "array<struct<place: int, words: string>>")("text", "found.place", hashes)
    words = read.select("row", F.explode(picked).alias("at")).select("row", "at.*")
    words = stored(words.join(members, ["row", "place"]).select("line", "words"), "words-to-compare")
    compared = pairs.join(words.toDF("a", "a_words"), "a").join(words.toDF("b", "b_words"), "b")
    alike = compared.where(_edit_similar(min_similarity)("a_words", "b_words"))
    return stored(alike.select("a", "b"), "alike-lines")


def _edit_similar(min_similarity: float) -> Callable[..., Column]:
    def similar(a: str, b: str) -> bool:
        allowed = int((1 - min_similarity) * max(len(a), len(b)) + 1e-9)
        if abs(len(a) - len(b)) > allowed:
            return False
        if _word_edits(a.split(" "), b.split(" ")) <= allowed:
            return True
        return (len(a) < LONG_LINE or _share_enough(a, b, allowed)) and edits_within(a, b, allowed)

    def apply(a: pa.Array, b: pa.Array) -> pa.Array:
        return pa.array(map(similar, a.to_pylist(), b.to_pylist()), pa.bool_())

    return F.arrow_udf(apply, "boolean")


def _word_edits(a: list[str], b: list[str]) -> float:
    """Characters to edit if unequal words are replaced where they stand: at least the edit distance."""
    return sum(max(len(x), len(y)) for x, y in zip(a, b) if x != y) if len(a) == len(b) else float("inf")


def _share_enough(a: str, b: str, allowed: int) -> bool:
    """Whether ``allowed`` edits can turn ``a`` into ``b``, as each changes at most three runs of three characters."""
    runs, others = (Counter(map("".join, zip(text, text[1:], text[2:]))) for text in (a, b))
    return (runs & others).total() >= max(len(a), len(b)) - 2 - 3 * allowed


def _bits(number: int, count: int) -> np.ndarray:
    """The lowest ``count`` bits of ``number``, lowest first."""
    data = np.frombuffer(number.to_bytes(-(-count // 8), "little"), np.uint8)
    return np.unpackbits(data, count=count, bitorder="little").view(np.int8)


def edits_within(a: str, b: str, allowed: int) -> bool:
    """Whether at most ``allowed`` insertions, deletions and replacements of characters turn ``a`` into ``b``."""
    a, b = (np.frombuffer(text.encode("utf-32-le"), np.uint32) for text in (a, b))
    for _ in range(2):  # what both begin with needs no edits, nor what both end with
        short = min(len(a), len(b))
        unequal = np.flatnonzero(a[:short] != b[:short])
        same = unequal[0] if len(unequal) else short
        a, b = a[same:][::-1], b[same:][::-1]
    if max(len(a), len(b)) <= allowed:
        return True
    # Myers' bit vectors: bit i tells whether row i + 1 of the distance table is one more, or one less, than row i.
    places = {c: int.from_bytes(np.packbits(a == c, bitorder="little").tobytes(), "little") for c in set(a.tolist())}
    full = (1 << len(a)) - 1
    more, less = full, 0
    left = np.arange(len(a), -1, -1)  # characters of a after each row
    for done, c in enumerate(b.tolist(), start=1):
        equal = places.get(c, 0)
        level = (((equal & more) + more) ^ more) | equal | less
        up = (less | ~(level | more)) << 1 | 1
        down = (level & more) << 1
        more = (down | ~(level | up)) & full
        less = up & level & full
        if done % STEPS_BETWEEN_CHECKS == 0:
            # The edits so far at each row, and at least as many more as what is left differs in length.
            rises, falls = (_bits(rows, len(a)) for rows in (more, less))
            edits = done + np.concatenate([[0], np.cumsum(rises - falls, dtype=np.int64)])
            if (edits + np.abs(left - (len(b) - done))).min() > allowed:
                return False
    return len(b) + more.bit_count() - less.bit_count() <= allowed


def _without_places(texts: pa.Array, removed: pa.Array) -> pa.Array:
    """Each text without its lines at the ``removed`` places."""
    kept = []
    for text, places in zip(texts.to_pylist(), removed.to_pylist()):
        places = set(places)
        kept.append("\n".join(line for i, line in enumerate(text.split("\n")) if i not in places))
    return pa.array(kept, pa.string())


def drop_repeated_lines(
    documents: DataFrame, keep: list[str] | None = None, min_words: int = 5, min_similarity: float = 0.8
) -> DataFrame:
    """Remove all but the first occurrence of repeated lines from ``text``.

    Occurrences are in the order of rows and lines. Exact repeats (of the
    normalised line) go whatever their length; lines without a word always stay.
    Lines of at least ``min_words`` words are also compared with different ones. Edit similarity is one
    less the edit distance of two normalised lines over the longer length. Of
    lines that are similar enough, one or two in a hundred are not found, as they share no key.

    Returns ``doc`` (a struct of the columns ``keep``, default all), ``text``
    without the repeats, and the numbers of ``lines`` and of ``removed_lines``.
    Null texts stay null and empty ones empty; a repeated row loses all lines
    that have a word; no rows give none.
    """
    read = documents.select(
        F.monotonically_increasing_id().alias("row"),
        F.struct(*(keep or documents.columns)).alias("doc"),
        "text",
        _read_lines(F.col("text"), min_words).alias("read"),
    )
    read = stored(read.select("row", "doc", "text", "read.*"), "fingerprinted-lines")
    found = read.select("row", F.explode("found").alias("at")).select("row", "at.*")
    # Keys travel two by two in columns of their own, which a hash aggregate can hold.
    keys = [f"keys_{k}" for k in range(0, KEYS, 2)]
    two = [F.expr(f"shiftleft(cast(get(keys, {k}) as long), 32) | (get(keys, {k + 1}) & 4294967295L)") for k in range(0, KEYS, 2)]
    lines = found.select("*", *(both.alias(name) for both, name in zip(two, keys))).groupBy("line").agg(
        *(F.min(name).alias(name) for name in ("bits", "size", *PAIR_BITS, *keys)),
        F.min("row").alias("row"),
        F.min_by("place", "row").alias("place"),
        F.count("*").alias("times"),
    )
    each = [F.shiftright(both, 32).cast("int") for name in keys for both in (F.col(name), F.shiftleft(name, 32))]
    lines = lines.select("line", "bits", "size", *PAIR_BITS, F.array_compact(F.array(*each)).alias("keys"), "row", "place", "times")
    lines = stored(lines, "distinct-lines")

    sent = stored(_sharing_keys(lines, min_similarity), "lines-sharing-keys")
    # A few pairs per line join most of what belongs together; all other close pairs between groups follow.
    linked = _alike(stored(_first_pairs(sent), "first-pairs"), lines, read, min_similarity)
    formed = stored(connected_groups(linked), "first-line-groups")
    between = stored(_pairs_between_groups(sent, formed, min_similarity), "pairs-between-groups")
    linked = formed.select("node", "root").union(_alike(between, lines, read, min_similarity)).toDF("a", "b")
    groups = connected_groups(linked).withColumnRenamed("node", "line")
    first = F.struct("row", "place")
    grouped = lines.join(groups, "line").select("line", "root", first.alias("first"))
    firsts = grouped.groupBy("root").agg(F.min("first").alias("kept"))
    grouped = stored(grouped.join(firsts, "root").select("line", "kept"), "grouped-lines")
    copied = lines.where("times > 1").join(grouped, "line", "left_anti").select("line", first.alias("kept"))
    repeated = stored(grouped.union(copied), "repeated-lines")

    may_repeat = _in_filter(repeated.select(F.col("line").alias("hash")))
    removed = found.select("row", "place", "line").where(may_repeat("line")).join(repeated, "line").where("struct(row, place) <> kept")
    removed = stored(removed.groupBy("row").agg(F.collect_list("place").alias("removed")), "removed-lines")
    return _with_lines_removed(read, removed)


def _with_lines_removed(read: DataFrame, removed: DataFrame) -> DataFrame:
    """The texts of ``read`` without the lines that they ``repeat`` themselves and those at the places ``removed`` (by ``row``)."""
    may_change = _in_filter(removed.select(F.xxhash64("row").alias("hash")))
    read = read.select("row", "doc", "text", "repeats", may_change(F.xxhash64("row")).alias("elsewhere"))
    lines = F.coalesce(F.size(F.split("text", "\n")), F.lit(0)).alias("lines")
    same = read.where("not elsewhere and size(repeats) = 0").select("doc", "text", lines, F.lit(0).alias("removed_lines"))
    changed = read.where("elsewhere or size(repeats) > 0").join(removed, "row", "left")
    changed = changed.where("text is not null").withColumn("removed", F.concat("repeats", F.coalesce("removed", F.array().cast("array<int>"))))
    new_text = F.arrow_udf(_without_places, "string")("text", "removed").alias("text")
    return same.union(changed.select("doc", new_text, lines, F.size("removed").alias("removed_lines")))
