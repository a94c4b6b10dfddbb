"""The comparisons behind line duplicates, against plain versions on small random input."""

import random

import pyarrow as pa
import pytest

from eventide.llm import lines


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        below = [i]
        for j, y in enumerate(b, 1):
            below.append(min(below[-1] + 1, row[j] + 1, row[j - 1] + (x != y)))
        row = below
    return row[-1]


def test_edits_within_is_exact():
    draw = random.Random(1)
    for _ in range(3000):
        a, b = ("".join(draw.choices("ab é😀", k=draw.randint(0, 12))) for _ in range(2))
        distance = edit_distance(a, b)
        assert lines.edits_within(a, b, distance)
        assert distance == 0 or not lines.edits_within(a, b, distance - 1)
        assert lines._word_edits(a.split(" "), b.split(" ")) >= distance
        assert lines._share_enough(a, b, distance)


@pytest.mark.parametrize("rows_at_once", [1, 7, 40, 10_000])
def test_only_rows_without_a_close_one_are_left_out(monkeypatch, rows_at_once):
    monkeypatch.setattr(lines, "ROWS_AT_ONCE", rows_at_once)
    monkeypatch.setattr(lines, "MAX_BITS", 3)
    monkeypatch.setattr(lines, "MAX_BITS_ONE_KEY", 1)
    draw = random.Random(rows_at_once)
    sizes = [1, 2, 3, lines.NEIGHBOURS, lines.NEIGHBOURS + 1, lines.NEIGHBOURS + 2, 60] * 4
    rows = [(key, draw.getrandbits(7) - 64) for key, size in enumerate(sizes) for _ in range(size)]
    rows = [(key, bits, line) for line, (key, bits) in enumerate(rows)]
    length = [draw.choice([70, 80, 100]) for _ in rows]
    marks = [draw.choice([0, 0x0101010101010100, 0x0101010101010101]) for _ in rows]  # each two share eight keys, seven, one or none
    columns = zip(["key", "bits", "line", "size", "marks"], [*zip(*rows), length, marks])
    table = pa.table({name: pa.array(column, pa.int64()) for name, column in columns})
    batches = table.to_batches(max_chunksize=5)
    found = [row for batch in lines._with_close_ones(iter(batches)) for row in batch.to_pylist()]

    def close(a, b):
        (_, bits, line), (_, its, other) = rows[a], rows[b]
        shared = sum(x == y for x, y in zip(marks[line].to_bytes(8), marks[other].to_bytes(8)))
        return ((bits ^ its) & (1 << 64) - 1).bit_count() <= (3 if shared > 1 else 1) and {length[line], length[other]} != {70, 100}

    having_close = {l for k, _, l in rows if any(k == key and l != other and close(l, other) for key, _, other in rows)}
    kept = [row["line"] for row in found]
    assert len(kept) == len(set(kept)) and having_close <= set(kept)
    # In small groups every row is compared with all others.
    assert all(sizes[rows[line][0]] > lines.NEIGHBOURS + 1 for line in set(kept) - having_close)
    for row in found:
        for other in (row["usual"], row["before"]):
            assert other is None or (other < row["line"] and rows[other][0] == row["key"] and close(other, row["line"]))


def test_no_rows_give_no_rows():
    assert sum(len(batch) for batch in lines._with_close_ones(iter([]))) == 0


def test_comparisons_that_end_early_are_exact(monkeypatch):
    monkeypatch.setattr(lines, "STEPS_BETWEEN_CHECKS", 3)
    draw = random.Random(5)
    for _ in range(500):
        a, b = ("".join(draw.choices("abc", k=draw.randrange(30))) for _ in range(2))
        distance = edit_distance(a, b)
        assert lines.edits_within(a, b, distance)
        assert distance == 0 or not lines.edits_within(a, b, distance - 1)
