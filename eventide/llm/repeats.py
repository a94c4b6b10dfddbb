"""Passages that stand anywhere else too, to the byte, however the texts around them differ.

Every string of ``length`` bytes belongs to one anchor: the piece of half its
length inside it whose hash is smallest. Equal strings have equal anchors at
the same place, so each anchor can be searched by itself. Where all strings of
an anchor stand in equal surroundings, counting them is enough. Otherwise one
example of each surrounding goes into a suffix order with its Burrows-Wheeler
transform, and breadth-first backward extension finds the common prefixes of
neighbouring suffixes by rising length, up to ``length``.

An anchor with very many surroundings doesn't fit one task: its strings are
counted by their hashes instead, with the sums started before the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.filters import hash_filter, passes
from eventide.llm.text import small_batches, stored, word_hashes

_BASE = 0x9E3779B97F4A7C15
# Long texts are hashed in parts, so that places fit 24 bits and arrays stay small.
_PART = 1 << 20
# Bytes put in one suffix order; it takes about 150 bytes for each.
ORDERED_BYTES = 1 << 20
# Surroundings of an anchor beyond which its strings are counted by hash.
MANY_SURROUNDINGS = 1000


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ x >> np.uint64(32)


def _sliding_min(a: np.ndarray, width: int) -> np.ndarray:
    size = 1
    while 2 * size <= width:
        a, size = np.minimum(a[:-size], a[size:]), 2 * size
    return np.minimum(a[: len(a) - (width - size)], a[width - size :])


class Anchors:
    """Finds the anchors of all strings of ``length`` bytes in texts."""

    def __init__(self, length: int):
        self.length = length
        self.symbols = word_hashes([bytes([c]) for c in range(256)])
        count = _PART + length + 1
        self.powers = np.cumprod(np.full(count, _BASE, np.uint64)) * np.uint64(pow(_BASE, -1, 2**64))
        self.inverses = np.cumprod(np.full(count, pow(_BASE, -1, 2**64), np.uint64)) * np.uint64(_BASE)

    def _sums(self, text: np.ndarray) -> np.ndarray:
        return np.concatenate([[np.uint64(0)], np.cumsum(self.symbols[text] * self.powers[: len(text)])])

    def _hashes(self, sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return _mixed((sums[ends] - sums[starts]) * self.inverses[starts])

    def string_hashes(self, text: bytes) -> np.ndarray:
        """A hash for every string of ``length`` bytes of a short text."""
        starts = np.arange(len(text) - self.length + 1)
        return self._hashes(self._sums(np.frombuffer(text, np.uint8)), starts, starts + self.length)

    def of(self, text: bytes) -> np.ndarray:
        """Rows ``start, count, anchor, surroundings``: ``count`` strings from ``start`` on share an anchor.

        ``surroundings`` is a hash of all their bytes and of the anchor's place among them.
        """
        found = [np.zeros((4, 0), np.uint64)]
        for offset in range(0, len(text) - self.length + 1, _PART):
            part = np.frombuffer(text, np.uint8, min(_PART + self.length - 1, len(text) - offset), offset)
            sums, size = self._sums(part), self.length // 2
            places = np.arange(len(part) - size + 1)
            hashes = self._hashes(sums, places, places + size)
            smallest = _sliding_min(hashes & np.uint64(2**64 - 2**24) | places.astype(np.uint64), self.length - size + 1)
            owner = (smallest & np.uint64(0xFFFFFF)).astype(np.int64)
            starts = np.flatnonzero(np.concatenate([[True], owner[1:] != owner[:-1]]))
            counts = np.diff(starts, append=len(owner))
            around = self._hashes(sums, starts, starts + counts + self.length - 1)
            around = _mixed(around ^ (owner[starts] - starts).astype(np.uint64))
            found.append(np.stack([(starts + offset).astype(np.uint64), counts.astype(np.uint64), hashes[owner[starts]], around]))
        return np.concatenate(found, axis=1)


def _suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Places of all suffixes in sorted order, by doubling; the last symbol of each string is unique."""
    base = int(symbols.max()) + 1
    padded = np.concatenate([symbols, np.zeros(3, np.int64)])
    key = padded[:-3]
    for i in (1, 2, 3):
        key = key * base + padded[i : len(symbols) + i]
    known, count = 4, len(symbols)
    order = np.argsort(key)
    while True:
        ordered = key[order]
        rank = np.empty(count, np.int64)
        rank[order] = np.cumsum(np.concatenate([[0], ordered[1:] != ordered[:-1]]))
        if rank[order[-1]] == count - 1:
            return order
        following = np.zeros(count, np.int64)
        following[: count - known] = rank[known:] + 1
        key, known = rank * (count + 1) + following, 2 * known
        order = np.argsort(key)


def repeated_places(texts: list[bytes], length: int) -> np.ndarray:
    """For the ``texts`` joined by one separator each: whether the ``length`` bytes from a place on stand twice."""
    joined = np.frombuffer(b"\xff".join(texts) + b"\xff", np.uint8)
    ends = np.cumsum([len(t) + 1 for t in texts]) - 1
    symbols = joined.astype(np.int64) + len(texts)
    symbols[ends] = np.arange(len(texts))
    order = _suffix_order(symbols)
    count = len(order)
    rank = np.empty(count, np.int64)
    rank[order] = np.arange(count)
    # The transform holds the symbol before each suffix; ``back`` leads to the suffix that starts with it.
    before = symbols[order - 1]
    back = rank[order - 1]
    at = np.empty(count, np.int64)
    at[back] = np.arange(count)
    same = np.concatenate([[False], before[at][1:] == before[at][:-1]])
    last_seen, next_seen = np.full(count, -1), np.full(count, count)
    last_seen[at[1:][same[1:]]] = at[:-1][same[1:]]
    next_seen[at[:-1][same[1:]]] = at[1:][same[1:]]
    # Neighbours in the order that start with different symbols have no common prefix.
    first = symbols[order]
    unknown = np.concatenate([[False], first[1:] == first[:-1], [False]])
    left = np.flatnonzero(~unknown[:-1])
    right = np.append(left[1:], count)
    for _ in range(1, length):
        if not len(left):
            break
        widths = right - left
        each = np.repeat(np.arange(len(left)), widths)
        inside = np.arange(len(each)) - np.repeat(np.cumsum(widths) - widths, widths) + left[each]
        inside, each = inside[before[inside] >= len(texts)], each[before[inside] >= len(texts)]
        left_ends = np.sort(back[inside[last_seen[inside] < left[each]]])
        right_ends = np.sort(back[inside[next_seen[inside] >= right[each]]]) + 1
        new = unknown[right_ends]
        left, right = left_ends[new], right_ends[new]
        unknown[right] = False
    repeated = np.zeros(count, bool)
    repeated[order] = unknown[:-1] | unknown[1:]
    return repeated


def _runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of every run of true ``flags``."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], flags.astype(np.int8), [0]])))
    return edges[::2], edges[1::2] - edges[::2]


def _shared_anchors(texts: DataFrame, length: int) -> np.ndarray:
    """A filter of the anchors that occur more than once; most don't, and nothing else is kept of them."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors = Anchors(length)
        for batch in batches:
            found = [anchors.of(text)[2] for text in batch["text"].to_pylist()]
            yield pa.record_batch([np.concatenate(found or [np.zeros(0, np.uint64)]).view(np.int64)], ["hash"])

    anchors = texts.select("text").mapInArrow(find, "hash long")
    return hash_filter(anchors.groupBy("hash").count().where("count > 1"))


def _anchor_table(texts: DataFrame, length: int, shared: np.ndarray) -> DataFrame:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors = Anchors(length)
        for batch in batches:
            rows, texts = batch["row"].to_numpy(), batch["text"].to_pylist()
            found = [anchors.of(text) for text in texts]
            found = [f[:, passes(shared, f[2])].view(np.int64) for f in found]
            row = np.repeat(rows, [f.shape[1] for f in found])
            columns = np.concatenate([np.zeros((4, 0), np.int64), *found], axis=1)
            yield pa.record_batch([row, *columns], ["row", "start", "count", "anchor", "around"])

    return texts.mapInArrow(find, "row long, start long, count long, anchor long, around long")


def _place_hashes(row: np.ndarray, start: np.ndarray) -> np.ndarray:
    return _mixed((start.astype(np.uint64) << np.uint64(40)) ^ row.astype(np.uint64))


def _place_hash(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    for row, start in batches:
        yield pa.array(_place_hashes(row.to_numpy(), start.to_numpy()).view(np.int64))


def _examples(texts: DataFrame, length: int, examples: np.ndarray, crowded: np.ndarray) -> DataFrame:
    """Bytes of the strings of each example, or hashes of its strings where the anchor is ``crowded``."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors = Anchors(length)
        for batch in batches:
            for row, text in zip(batch["row"].to_pylist(), batch["text"].to_pylist()):
                found = anchors.of(text)
                found = found[:, passes(examples, _place_hashes(np.full(found.shape[1], row), found[0]))]
                if not found.shape[1]:
                    continue
                many = passes(crowded, found[2])
                start, count, anchor, _ = found.view(np.int64)
                parts = [text[a : a + n + length - 1] for a, n in zip(start.tolist(), count.tolist())]
                hashes = [anchors.string_hashes(p).view(np.int64) if m else None for p, m in zip(parts, many)]
                yield pa.record_batch(
                    {
                        "row": np.full(len(start), row),
                        "start": start,
                        "anchor": anchor,
                        "part": pa.array([None if m else p for p, m in zip(parts, many)], pa.binary()),
                        "hashes": pa.array(hashes, pa.list_(pa.int64())),
                    }
                )

    return texts.mapInArrow(cut, "row long, start long, anchor long, part binary, hashes array<long>")


def _ordered_repeats(parts: DataFrame, length: int) -> DataFrame:
    """``row, start, count`` of strings that stand in several ``part`` values of one anchor."""

    def settle(group: list[tuple]) -> pa.RecordBatch:
        repeated = repeated_places([g[3] for g in group], length)
        found, offset = [np.zeros((3, 0), np.int64)], 0
        for row, start, _, part in group:
            at, count = _runs(repeated[offset : offset + len(part)])
            found.append(np.stack([np.full(len(at), row), start + at, count]))
            offset += len(part) + 1
        return pa.record_batch(list(np.concatenate(found, axis=1)), ["row", "start", "count"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, current, size = [], [], 0
        for batch in batches:
            for record in zip(*(batch[c].to_pylist() for c in ("row", "start", "anchor", "part"))):
                if current and current[0][2] != record[2]:
                    held, current = held + current if len(current) > 1 else held, []
                    if size > ORDERED_BYTES:
                        yield settle(held)
                        held, size = [], 0
                current.append(record)
                size += len(record[3])
        held += current
        if held:
            yield settle(held)

    return parts.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(search, "row long, start long, count long")


def _merged(spans: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for column in spans:
        merged = []
        for row in column.to_pylist():
            done: list[list[int]] = []
            for start, end in row:
                if done and start <= done[-1][1]:
                    done[-1][1] = max(end, done[-1][1])
                else:
                    done.append([start, end])
            merged.append(done)
        yield pa.array(merged, pa.list_(pa.list_(pa.int64())))


def repeated_spans(texts: DataFrame, length: int) -> DataFrame:
    """``row, spans`` of texts (``row``, ``text`` in bytes) with strings of ``length`` bytes that start elsewhere too.

    ``spans`` holds the start and end of every stretch that such strings cover, in order.
    """
    places = stored(_anchor_table(texts, length, _shared_anchors(texts, length)), "anchors")
    kinds = places.groupBy("anchor", "around").agg(F.count("*").alias("n"), F.min(F.struct("row", "start")).alias("place"))
    kinds = stored(kinds, "surroundings")
    # Surroundings that stand twice are repeated as a whole; only single ones are compared with the anchor's others.
    mixed = kinds.groupBy("anchor").agg(F.count("*").alias("kinds"), F.min("n").alias("least")).where("kinds > 1 and least = 1")
    mixed = stored(mixed, "mixed-anchors")
    examples = hash_filter(
        kinds.join(mixed, "anchor", "left_semi").select(F.arrow_udf(_place_hash, "long")("place.row", "place.start").alias("hash"))
    )
    crowded = hash_filter(mixed.where(F.col("kinds") > MANY_SURROUNDINGS).select(F.col("anchor").alias("hash")))
    found = stored(_examples(texts, length, examples, crowded), "surrounding-texts")

    ordered = _ordered_repeats(found.where("part is not null").drop("hashes"), length)
    strings = found.where("part is null").select("row", "start", F.posexplode("hashes").alias("place", "hash"))
    strings = strings.selectExpr("row", "start + place as start", "hash")
    twice = strings.groupBy("hash").count().where("count > 1").select("hash")
    by_hash = strings.join(twice, "hash", "left_semi").selectExpr("row", "start", "1L as count")
    whole = places.join(kinds.where("n > 1"), ["anchor", "around"], "left_semi").select("row", "start", "count")
    covered = ordered.union(by_hash).union(whole)
    span = F.array("start", F.col("start") + F.col("count") + (length - 1))
    spans = covered.groupBy("row").agg(F.array_sort(F.collect_list(span)).alias("spans"))
    return spans.select("row", F.arrow_udf(_merged, "array<array<bigint>>")("spans").alias("spans"))


def _without(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    for texts, spans in batches:
        kept = []
        for text, removed in zip(texts.to_pylist(), spans.to_pylist()):
            starts = [0, *(end for _, end in removed or [])]
            ends = [*(start for start, _ in removed or []), len(text)]
            kept.append(b"".join(text[a:b] for a, b in zip(starts, ends)))
        yield pa.array(kept, pa.binary())


def remove_repeats(documents: DataFrame, length: int = 400, keep: list[str] | None = None) -> DataFrame:
    """Remove every byte of ``text`` inside a string of ``length`` bytes that also starts anywhere else.

    Gives ``doc`` (the columns ``keep``, all by default), ``n_bytes``,
    ``spans`` (start and end of each removed stretch) and ``kept``, the
    remaining bytes, which may begin or end inside a character. All
    occurrences go, the first too; strings are looked up in the texts as they
    come in. Null texts are empty. Repeated rows repeat each other's text.
    """
    small_batches(documents.sparkSession)
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    columns = documents.columns if keep is None else keep
    docs = documents.select(F.monotonically_increasing_id().alias("row"), F.struct(*columns).alias("doc"), text.alias("text"))
    docs = stored(docs, "numbered-documents")
    spans = stored(repeated_spans(docs.select("row", "text"), length), "repeated-spans")
    return docs.join(spans, "row", "left").select(
        "doc",
        F.octet_length("text").cast("long").alias("n_bytes"),
        F.coalesce("spans", F.array().cast("array<array<bigint>>")).alias("spans"),
        F.arrow_udf(_without, "binary")("text", "spans").alias("kept"),
    )
