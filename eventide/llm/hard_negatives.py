"""Hard negatives for embedding training: close rows of another label, for each anchor and positive.

Anchors are clustered. Where a task holds a part of the rows, it sorts that
part once per cluster, by an upper bound on the product with any member: an
anchor at most ``spread`` away from the cluster's centre can be no nearer to a
row than the row's own angle to the centre less ``spread``. Every member walks
this shared list and stops as soon as the bound shows that nothing better
follows. Only the best few rows of each part are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.llm.text import stored

# Numbers in the anchor vectors that are sent to the tasks at once (8 MB).
ANCHOR_NUMBERS = 1 << 20
# Numbers in the part of the rows that a task sorts at once (64 MB).
ROW_NUMBERS = 1 << 23
CLUSTER_ANCHORS = 128

_FOUND = "anchor_id long, positive_id long, positive_score long, other_id long, score long"


class Searches(NamedTuple):
    """Searches for the best rows of an anchor; ``anchor`` is its place among ``vectors``, ``ids`` and ``labels``."""

    vectors: np.ndarray
    ids: np.ndarray
    labels: np.ndarray
    anchor: np.ndarray
    positive_id: np.ndarray
    low: np.ndarray
    high: np.ndarray


def _matrix(lists: pa.Array, width: int) -> np.ndarray:
    """Lists of numbers as rows of ``width``; missing numbers are zero."""
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    row = np.repeat(np.arange(len(sizes)), sizes)
    column = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    out = np.zeros((len(sizes), width), np.int64)
    out[row, column] = lists.flatten().to_numpy(zero_copy_only=False)
    return out


def _units(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    lengths = np.linalg.norm(vectors.astype(float), axis=1)
    return vectors / np.maximum(lengths, 1e-300)[:, None], lengths


def _clusters(vectors: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, float]]:
    """Groups of similar ``vectors``: their places, unit centre and largest angle to it."""
    units = _units(vectors)[0]
    centres = units[::CLUSTER_ANCHORS]
    for _ in range(5):
        nearest = np.argmax(units @ centres.T, axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, units)
        centres = _units(sums)[0]
    nearest = np.argmax(units @ centres.T, axis=1)
    groups = [(np.flatnonzero(nearest == c), centres[c]) for c in np.unique(nearest)]
    return [(at, centre, float(np.arccos(np.clip(units[at] @ centre, -1, 1)).max())) for at, centre in groups]


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact products of all rows of ``a`` and ``b``, through floats where these are exact."""
    if float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1] < 2**53:
        return (a.astype(float) @ b.T.astype(float)).astype(np.int64)
    return a @ b.T


def _walk(searches: Searches, members: np.ndarray, shared: np.ndarray, bounds: np.ndarray, rows: tuple, same: bool, top: int):
    """``search, id, score`` of the best ``top`` rows for ``members``, by score and then smallest id.

    ``shared`` lists the rows by falling ``bounds``, which hold for anchors of length one.
    """
    ids, labels, vectors = rows
    anchor = searches.anchor[members]
    lengths = _units(searches.vectors[anchor])[1]
    # The last of the kept rows of each member, once it has ``top`` of them.
    last_score, last_id = np.full(len(members), np.iinfo(np.int64).min), np.full(len(members), np.iinfo(np.int64).max)
    found = np.zeros((3, 0), np.int64)
    walking, start, step = np.arange(len(members)), 0, 64
    while start < len(shared) and len(walking):
        part, a = shared[start : start + step], anchor[walking]
        places, back = np.unique(a, return_inverse=True)
        scores = _products(searches.vectors[places], vectors[part])[back]
        limit, low, high = last_score[walking], searches.low[members[walking]], searches.high[members[walking]]
        fits = (scores > limit[:, None]) | (scores == limit[:, None]) & (ids[part] < last_id[walking][:, None])
        fits &= (scores >= low[:, None]) & (scores <= high[:, None])
        fits &= ((labels[part] == searches.labels[a][:, None]) == same) & (ids[part] != searches.ids[a][:, None])
        who, which = np.nonzero(fits)
        found = np.concatenate([found, [walking[who], scores[who, which], ids[part[which]]]], axis=1)
        found = found[:, np.lexsort((found[2], -found[1], found[0]))]
        rank = np.arange(found.shape[1]) - np.searchsorted(found[0], found[0])
        full = found[:, rank == top - 1]
        last_score[full[0]], last_id[full[0]] = full[1], full[2]
        found = found[:, rank < top]
        start, step = start + step, min(2 * step, 2048)
        if start < len(shared):
            reach = lengths[walking] * bounds[shared[start]]
            reach += 1 + 1e-9 * np.abs(reach)
            walking = walking[reach >= np.maximum(last_score[walking], low)]
    return members[found[0]], found[2], found[1]


def _best_rows(rows: DataFrame, searches: Searches, same: bool, top: int) -> DataFrame:
    """The best ``top`` rows for each search, with the ``same`` label as its anchor or another one."""
    width = searches.vectors.shape[1]
    clusters = _clusters(searches.vectors)

    def settle(batches: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches).combine_chunks()
        ids, labels = table["vec_id"].to_numpy(), table["label"].to_numpy()
        vectors = _matrix(table["vector"].chunk(0), width) if len(table) else np.zeros((0, width), np.int64)
        units, lengths = _units(vectors)
        for places, centre, spread in clusters:
            angles = np.arccos(np.clip(units @ centre, -1, 1))
            bounds = lengths * np.cos(np.maximum(angles - spread, 0))
            members = np.flatnonzero(np.isin(searches.anchor, places))
            search, other, score = _walk(searches, members, np.argsort(-bounds), bounds, (ids, labels, vectors), same, top)
            yield pa.record_batch(
                {
                    "anchor_id": searches.ids[searches.anchor[search]],
                    "positive_id": searches.positive_id[search],
                    "positive_score": searches.high[search],
                    "other_id": other,
                    "score": score,
                }
            )

    def search_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, held = [], 0
        for batch in batches:
            part.append(batch)
            held += batch.num_rows * width
            if held >= ROW_NUMBERS:
                yield from settle(part)
                part, held = [], 0
        if part:
            yield from settle(part)

    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "other_id")
    found = rows.select("vec_id", "label", "vector").mapInArrow(search_part, _FOUND)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, least_percent: int = 80
) -> DataFrame:
    """For each anchor and each of its ``positives`` best rows of the same label, the best rows of other labels.

    Takes ``vec_id`` (long), ``label`` (integer) and ``vector`` (whole
    numbers); gives ``anchor_id, positive_id, rank, negative_id,
    positive_score, negative_score``. Scores are inner products, exact while
    they fit a long; ties go to the smaller id. A negative scores at most as
    high as the positive and at least ``least_percent`` of it.

    Rows with a null id, label, vector or number take no part. Of rows with the
    same id the smallest counts; shorter vectors end in zeros. Anchors are
    taken in blocks of bounded size, and each block meets all rows in one scan.
    """
    whole = vectors.where("vec_id is not null and label is not null and vector is not null and forall(vector, x -> x is not null)")
    rows = whole.withColumn("is_anchor", is_anchor).groupBy(F.col("vec_id").cast("long").alias("vec_id"))
    rows = rows.agg(F.min(F.struct(F.col("label").cast("long").alias("label"), "vector", "is_anchor")).alias("row"))
    rows = stored(rows.select("vec_id", "row.*"), "vectors")
    width, anchors = rows.agg(F.max(F.size("vector")), F.count_if("is_anchor")).first()
    blocks = anchors * (width or 0) // ANCHOR_NUMBERS + 1
    found = []
    for block in range(blocks):
        chosen = rows.where("is_anchor").where(F.expr(f"pmod(xxhash64(vec_id), {blocks})") == block).toArrow().combine_chunks()
        if not len(chosen):
            continue
        ids, labels = chosen["vec_id"].to_numpy(), chosen["label"].to_numpy()
        matrix, places = _matrix(chosen["vector"].chunk(0), width), np.arange(len(ids))
        limits = np.iinfo(np.int64)
        search = Searches(matrix, ids, labels, places, ids, np.full(len(ids), limits.min), np.full(len(ids), limits.max))
        near = _best_rows(rows, search, True, positives).toArrow()
        by_id = np.argsort(ids)
        anchor = by_id[np.searchsorted(ids, near["anchor_id"].to_numpy(), sorter=by_id)]
        score = near["score"].to_numpy()
        least = -(-least_percent * score // 100)
        found.append(_best_rows(rows, Searches(matrix, ids, labels, anchor, near["other_id"].to_numpy(), least, score), False, negatives))
    empty = rows.sparkSession.createDataFrame([], _FOUND).withColumn("rank", F.lit(1))
    return reduce(DataFrame.union, found or [empty]).select(
        *["anchor_id", "positive_id", "rank"], F.col("other_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
