"""Hard negatives against a comparison with every row, with ties, odd rows and several blocks."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from eventide.llm import hard_negatives, jobs


def plain_negatives(rows, is_anchor, count: int = 5) -> list[tuple]:
    out = []
    for a, label, vector in (r for r in rows if is_anchor(r[0])):
        scored = sorted((-sum(x * y for x, y in zip(vector, v)), i, other) for i, other, v in rows if i != a)
        for p, positive, _ in [s for s in scored if s[2] == label][:count]:
            hard = [s for s in scored if s[2] != label and 80 * -p <= 100 * -s[0] <= 100 * -p][:count]
            out += [(a, positive, rank, i, -p, -n) for rank, (n, i, _) in enumerate(hard, 1)]
    return sorted(out)


@pytest.mark.parametrize("numbers", [1 << 20, 200])
def test_same_as_comparing_every_row(spark, monkeypatch, numbers):
    monkeypatch.setattr(hard_negatives, "ANCHOR_NUMBERS", numbers)
    monkeypatch.setattr(hard_negatives, "ROW_NUMBERS", 10 * numbers)
    monkeypatch.setattr(hard_negatives, "CLUSTER_ANCHORS", 4)
    rows = [(i, i % 3, [(i * k * 7919) % 41 - 12 + k for k in range(1, 6)]) for i in range(400)]
    # Made up: one vector shared by many rows, zero and short vectors, and large numbers.
    rows += [(400 + i, i % 3, [9, 9, 9, 9, 9]) for i in range(200)]
    rows += [(600, 1, [0, 0, 0, 0, 0]), (601, 2, [5, 5]), (610, 1, []), (620, 0, [1 << 28, 3, 0, 0, 1]), (621, 1, [1 << 28, 2, 0, 0, 1])]
    left_out = [(None, 1, [1]), (630, None, [1]), (640, 1, None), (650, 1, [1, None])]
    df = spark.createDataFrame(rows + left_out + rows[:20], "vec_id long, label int, vector array<long>").repartition(4)
    got = hard_negatives.hard_negatives(df, F.col("vec_id") % 10 == 0)
    padded = [(i, label, v + [0] * (5 - len(v))) for i, label, v in rows]
    assert sorted(map(tuple, got.collect())) == plain_negatives(padded, lambda i: i % 10 == 0)
    assert hard_negatives.hard_negatives(df.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def test_stored_embeddings(spark, data_dir):
    table = spark.read.parquet(f"{data_dir}/sf0.1/embeddings.parquet")
    rows = [
        (r.vec_id, (r.label + 1) % 10 if r.vec_id % 7 == 0 else r.label, [math.floor(256 * x) for x in r.embedding])
        for r in table.collect()
        if r.label is not None and r.embedding is not None and all(x is not None and math.isfinite(x) for x in r.embedding)
    ]
    got = jobs.mined_hard_negatives(spark, f"{data_dir}/sf0.1")
    assert sorted(map(tuple, got.collect())) == plain_negatives(rows, lambda i: i % 100 == 0)
