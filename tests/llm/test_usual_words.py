"""Lines of the same usual words are told apart without comparing their texts. All lines are made up for the test."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from eventide.llm import lines


def test_lines_with_only_usual_words_in_common_are_not_compared(spark):
    draw = random.Random(3)
    usual = [f"word{i}" for i in range(600)]
    texts = []
    for _ in range(150):
        words = draw.choices(usual, [1 / n for n in range(1, 601)], k=60)
        texts.append(" ".join([*words[:30], "international standardisation", *words[30:]]))
    near = texts[0].replace("international", "internal")
    documents = spark.createDataFrame([(text,) for text in [*texts, near]], "text string")
    found = documents.select(F.explode(lines.line_fingerprints(F.col("text"), 5)).alias("f")).select("f.*", F.lit(1).alias("times"))
    apart = spark.createDataFrame([], "node long, root long")

    def to_compare(rows):
        return {frozenset(pair) for pair in lines._pairs_between_groups(lines._sharing_keys(rows).checkpoint(), apart).collect()}

    by_words, by_pairs = to_compare(found.drop(*lines.PAIR_BITS)), to_compare(found)
    first, *_, last = found.select("line").collect()
    assert frozenset((first.line, last.line)) in by_pairs <= by_words
    assert 100 * len(by_pairs) < len(by_words)


def test_keys_of_lines_that_are_not_close_are_left_out(spark):
    rows = [(0, 100, [1, 2]), (1, 110, [1, 3]), (-1, 100, [2, 3]), (0, 50, [1, 4]), (7, 100, [5, 5]), (0, 100, None)]
    found = spark.createDataFrame(rows, "bits long, size long, keys array<int>")
    kept = found.select("bits", "size", lines._meeting_keys(found, 0.8).alias("keys")).collect()
    # The fourth line is too short for the others, but has the key and the bits of one that isn't.
    assert [r["keys"] for r in kept] == [[1], [1], [], [1], [], []]


@pytest.mark.parametrize("rows_at_once", [1, 7, 40, 10_000])
def test_close_rows_under_a_key_are_found_across_batches(monkeypatch, rows_at_once):
    monkeypatch.setattr(lines, "ROWS_AT_ONCE", rows_at_once)
    draw = random.Random(rows_at_once)
    sizes = [1, 2, 3, lines.NEIGHBOURS, lines.NEIGHBOURS + 1, 60] * 4
    rows = sorted((key, draw.randint(50, 100), draw.getrandbits(63)) for key, size in enumerate(sizes) for _ in range(size))
    rows = [(key, size, bits if draw.random() < 0.8 else 1 << key) for key, size, bits in rows]
    table = pa.table({"key_and_size": [key << 32 | size for key, size, _ in rows], "bits": [bits for *_, bits in rows]})
    found = {h for b in lines._close_under_keys(iter(table.to_batches(max_chunksize=5)), 0.8) for h in b["hash"].to_pylist()}

    def close(a, b):
        return a[0] == b[0] and 5 * min(a[1], b[1]) >= 4 * max(a[1], b[1]) and (a[2] ^ b[2]).bit_count() <= lines.MAX_BITS

    def hashed(chosen):
        return {lines._key_hashes(np.array([key]), np.array([bits])).view(np.int64)[0] for key, _, bits in chosen}

    having_close = hashed(row for i, row in enumerate(rows) if any(close(row, other) for j, other in enumerate(rows) if i != j))
    assert having_close <= found
    # In small groups every row is compared with all others.
    assert found & hashed(row for row in rows if sizes[row[0]] <= lines.NEIGHBOURS + 1) <= having_close
