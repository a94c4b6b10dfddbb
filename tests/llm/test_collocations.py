"""Collocations against a plain count of all phrases, in one shard and in many."""

from __future__ import annotations

import re
from collections import Counter

import pytest

from eventide.llm import collocations
from tests.llm.plain import lower

# Made up: other spellings of blanks and piece ends, null languages and texts, repeated rows.
ODD = [
    ("en", "New York City. new york city, NEW\tYORK  city; new york\ncity " * 5, 1),
    ("en", "New York is big! is big is big is big", 2),
    ("en", "New York is big! is big is big is big", 2),
    (None, "a a a a a a a a", 3),
    ("und", "a a a b", 4),
    ("fr", None, 5),
    ("fr", " \t\r\x0b\x0c", 6),
    ("de", "Ünï \U0001f600 Ünï \U0001f600 x\x00y\x1cz " * 30, 7),
]


def plain_collocations(rows, support: int, longest: int, top: int) -> list[tuple]:
    pieces: dict[str, list] = {}
    for lang, text in rows:
        found = [re.findall("[^ \t]+", p) for p in re.split("[.,;:!?\n-\r]", lower(text))]
        pieces.setdefault("und" if lang is None else lang, []).extend(found)
    out = []
    for lang, parts in pieces.items():
        f = Counter(tuple(p[i : i + k]) for p in parts for k in range(1, longest + 1) for i in range(len(p) - k + 1))
        n = sum(map(len, parts))
        often = [p for p, a in f.items() if len(p) > 1 and a >= support]
        inside = {
            q[i:j]
            for q in often
            for i in range(len(q))
            for j in range(i + 1, len(q) + 1)
            if j - i < len(q) and f[q] >= f[q[i:j]]
        }
        ranked = []
        for p in set(often) - inside:
            score, k = min((1000 * f[p] * n // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            ranked.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, n, -score))
    return sorted(out)


@pytest.mark.parametrize("shard_words,part_words", [(24_000_000, 3_000_000), (5000, 1000), (500, 90)])
def test_same_as_counting_all_phrases(spark, data_dir, monkeypatch, shard_words, part_words):
    monkeypatch.setattr(collocations, "SHARD_WORDS", shard_words)
    monkeypatch.setattr(collocations, "PART_WORDS", part_words)
    odd = spark.createDataFrame(ODD, "lang string, text string, hash long")
    stored = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
    for documents, support in ((odd, 3), (stored, 15), (odd.limit(0), 3)):
        documents = documents.repartition(5).cache()
        rows = [(r.lang, r.text) for r in documents.collect()]
        got = collocations.collocations(documents, support, 5, 40)
        assert sorted(map(tuple, got.collect())) == plain_collocations(rows, support, 5, 40)
