"""Plain Python versions of the corpus operators, slow and direct, to compare results with."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import xxhash

SPACED = re.compile("[^\x20\x09-\x0d]+")
ALPHANUMERIC = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}


def lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m.group().lower(), text or "")


def mix_targets(sizes: dict[str | None, int]) -> dict[str | None, float]:
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights = {s: i % 3 + 1 for i, s in enumerate(order)}
    total, targets, open_ = float(sum(sizes.values())), {}, set(order)
    while open_:
        share = (total - sum(targets.values())) / sum(weights[s] for s in open_)
        full = {s for s in open_ if share * weights[s] > 3 * sizes[s]}
        if not full:
            return targets | {s: share * weights[s] for s in open_}
        targets |= {s: 3.0 * sizes[s] for s in full}
        open_ -= full
    return targets


def phrase_places(text: str) -> tuple[int, list[tuple[int, str]]]:
    words = ALPHANUMERIC.findall(lower(text))
    places = [
        (i, label)
        for phrase, label in PHRASES.items()
        for i in range(len(words))
        if words[i : i + len(phrase.split())] == phrase.split()
    ]
    return len(words), sorted(places)


def quality_measures(text: str) -> tuple:
    text = text or ""
    words = SPACED.findall(text)
    seen, repeated_lines = set(), 0
    for line in text.split("\n"):
        if SPACED.search(line):
            repeated_lines += line in seen
            seen.add(line)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    counts = Counter(windows)
    inside = {j for i, w in enumerate(windows) if counts[w] > 1 for j in range(i, i + 3)}
    n = len(words)
    failed = n < 50 or 100 * len(inside) > 50 * n
    return n, sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated_lines, len(inside), failed


def contamination(text: str, items: list[tuple[str, str]]) -> tuple:
    words = ALPHANUMERIC.findall(lower(text))
    hit, found = set(), set()
    for item_id, item in items:
        item_words = ALPHANUMERIC.findall(lower(item))
        size = min(13, len(item_words))
        windows = {tuple(item_words[i : i + size]) for i in range(len(item_words) - size + 1)} if size else set()
        for i in range(len(words) - size + 1):
            if size and tuple(words[i : i + size]) in windows:
                hit |= set(range(i, i + size))
                found.add(str(item_id))
    return len(words), len(hit), ",".join(sorted(found))


def secrets(text: str) -> list[tuple[int, int, int]]:
    text, spans = text or "", []
    assign = re.compile(
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII
    )
    spans += [(m.start(), 0, m.end()) for m in assign.finditer(text) if len(m[2]) >= 6]
    spans += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    spans += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(spans)


def simhash(text: str, size: int = 3) -> int:
    words = SPACED.findall(lower(text))
    shingles = [" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def groups(ids: list, linked) -> dict:
    """The smallest id that each id reaches over the pairs for which ``linked(i, j)`` holds."""
    root = {i: i for i in range(len(ids))}
    for i in range(len(ids)):
        for j in range(i):
            if linked(i, j) and root[i] != root[j]:
                old, new = root[i], root[j]
                root = {k: new if r == old else r for k, r in root.items()}
    smallest = defaultdict(list)
    for i, r in root.items():
        smallest[r].append(ids[i])
    return {i: min(smallest[r]) for i, r in root.items()}
