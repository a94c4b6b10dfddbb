"""Removal of repeated strings against a count of all strings, with every way of searching an anchor."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from eventide.llm import jobs, repeats


def plain_removal(texts: list[bytes], length: int) -> list[tuple[int, bytes]]:
    count = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    out = []
    for t in texts:
        gone = bytearray(len(t))
        for i in range(len(t) - length + 1):
            if count[t[i : i + length]] > 1:
                gone[i : i + length] = b"\x01" * length
        runs = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((runs, bytes(c for c, g in zip(t, gone) if not g)))
    return out


def test_suffix_order_finds_repeated_places():
    draw = random.Random(1)
    for length in (1, 2, 7, 40):
        texts = [bytes(draw.choices(b"ab", k=draw.randrange(60))) for _ in range(9)] + [b"", b"a" * 50, b"ab" * 30]
        count = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
        want = [i + length <= len(t) and count[t[i : i + length]] > 1 for t in texts for i in range(len(t) + 1)]
        assert repeats.repeated_places(texts, length).tolist() == want


@pytest.mark.parametrize("many,part", [(1000, 1 << 20), (1, 1 << 20), (1000, 90)])
def test_same_as_counting_all_strings(spark, monkeypatch, many, part):
    monkeypatch.setattr(repeats, "MANY_SURROUNDINGS", many)
    monkeypatch.setattr(repeats, "_PART", part)
    monkeypatch.setattr(repeats, "ORDERED_BYTES", 500)
    draw = random.Random(2)
    # Made up: passages around the limit of 40 bytes inside other text, periodic texts, copies, empty and null texts.
    shared = ["".join(draw.choices("abcdé ", k=n)) for n in (30, 39, 40, 41, 90, 200)]
    texts = [
        "".join(draw.choices("xyz\n", k=draw.randrange(50))) + draw.choice(shared) + "".join(draw.choices("uvw", k=draw.randrange(50)))
        for _ in range(150)
    ]
    texts += ["a" * 300, "ab" * 100, "ab" * 19, None, "", None, shared[-1], shared[-1], shared[-1][:77]]
    df = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, row long").repartition(4)
    got = {r.doc.doc_id: (len(r.spans), bytes(r.kept)) for r in repeats.remove_repeats(df, 40).collect()}
    want = plain_removal([(t or "").encode() for t in texts], 40)
    assert got == dict(enumerate(want))
    assert repeats.remove_repeats(df.limit(0), 40).count() == 0


def test_stored_documents(spark, data_dir):
    table = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    texts = {r.doc_id: (r.text or "").encode() for r in table.collect()}
    seen: dict[int, int] = {}
    anchors = repeats.Anchors(400)
    hashes = {i: anchors.string_hashes(t) if 400 <= len(t) < 1 << 20 else np.zeros(0, np.uint64) for i, t in texts.items()}
    values, counts = np.unique(np.concatenate(list(hashes.values())), return_counts=True)
    seen = values[counts > 1]
    for r in jobs.documents_without_repeats(spark, f"{data_dir}/sf0.01").collect():
        text = texts[r.doc_id]
        gone = np.zeros(len(text) + 1, np.int64)
        at = np.flatnonzero(np.isin(hashes[r.doc_id], seen))
        np.add.at(gone, at, 1)
        np.add.at(gone, at + 400, -1)
        kept = np.cumsum(gone)[:-1] == 0
        data = np.frombuffer(text, np.uint8)[kept].tobytes()
        spans = int((np.diff(kept.astype(int), prepend=1) == -1).sum())
        assert (r.n_bytes, r.n_removed, r.n_spans) == (len(text), len(text) - len(data), spans)
        assert r.kept_sha256 == hashlib.sha256(data).hexdigest()
