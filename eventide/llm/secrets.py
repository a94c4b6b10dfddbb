"""Finding credentials: known patterns, and strings that look random.

Two character Markov models, one of random strings and one of ordinary words
and identifiers, score each long unbroken string; where the random model
explains it better by a margin, it is reported.
"""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.text import per_text

_VALUE = "[A-Za-z0-9+/_.=-]+"
_ASSIGN = re.compile(
    rf"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?({_VALUE})""", re.IGNORECASE | re.ASCII
)
_ASSIGN_NAMES = re.compile("(?:passw|secre|token|api)", re.IGNORECASE | re.ASCII)
_ACCESS = re.compile("AKIA[A-Z0-9]{16,}")
_HEX = re.compile("[0-9a-f]{24,}")
_CANDIDATE = re.compile("[A-Za-z0-9+/_=-]{20,}")

KINDS = ["assign", "access", "hex", "random"]


def known_secrets(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` in code points of assignments, access keys and hex strings; kinds index ``KINDS``."""
    spans = []
    if _ASSIGN_NAMES.search(text):
        spans += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 6]
    if "AKIA" in text:
        spans += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    spans += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    return sorted(spans)


def train(samples: DataFrame) -> np.ndarray:
    """Log-likelihood ratio (random to ordinary) of each pair of adjacent ASCII characters.

    ``samples`` has ``string`` and ``random`` (boolean); rows with a null are
    ignored. Spark counts the pairs, so the driver receives at most
    2 x 128 x 128 rows. One is added to each count.
    """
    pair = F.explode(F.expr("transform(sequence(1, length(string) - 1), i -> substr(string, i, 2))"))
    pairs = samples.where("length(string) > 1 and random is not null").select("random", pair.alias("pair"))
    pairs = pairs.where("pair rlike '^[\\\\x01-\\\\x7E]{2}$'").groupBy("random", "pair").count().collect()
    counts = np.ones((2, 128, 128))
    for random, (a, b), n in pairs:
        counts[int(random), ord(a), ord(b)] += n
    ordinary, chance = np.log(counts / counts.sum(axis=2, keepdims=True))
    return chance - ordinary


def labelled_strings(texts: DataFrame, rows: int = 20_000, seed: int = 7) -> DataFrame:
    """Training samples: strings of ``rows`` documents at most, and random strings.

    Ordinary strings are all unbroken strings of the documents outside known
    secrets, words joined as in identifiers and paths, and dates, numbers and
    rules of one repeated sign, which few documents may have. Random ones are drawn from the
    Base64, hexadecimal and alphanumeric alphabets by hashing row numbers.
    """
    texts = texts.where("text is not null").limit(rows)
    known = "|".join([f"(?i:{_ASSIGN.pattern})", _ACCESS.pattern, _HEX.pattern])
    whole = texts.select(F.regexp_replace("text", known, " ").alias("text")).select(
        F.explode(F.regexp_extract_all("text", F.lit("[A-Za-z0-9+/_=-]{2,100}"), F.lit(0))).alias("string")
    )
    words = texts.select(
        F.explode(F.expr("slice(regexp_extract_all(text, '[A-Za-z_]{2,19}', 0), 1, 60)")).alias("string")
    )
    words = words.select(
        F.explode(
            F.expr("array(concat(string, '_', lower(string)), concat(lower(string), '-', string), concat('/', lower(string), '/', string))")
        ).alias("string")
    )
    day = "cast(date_add(date'1990-01-01', cast(id * 7 % 20000 as int)) as string)"
    signs = [f"if(id % 20 = 0, repeat('{sign}', 40), null)" for sign in "-_=+/"]
    number = f"cast(conv(substr(sha2(concat('{seed}-', id), 256), 1, 15), 16, 10) as string)"
    regular = texts.sparkSession.range(rows).select(
        F.explode(F.expr(f"array({day}, concat({day}, '-', {day}), concat({number}, {number}), {', '.join(signs)})")).alias("string")
    )
    ordinary = whole.unionByName(words).unionByName(regular).select("string", F.lit(False).alias("random"))
    digest = f"sha2(concat('{seed}:', id), 256)"
    random = texts.sparkSession.range(rows).select(
        F.explode(F.expr(f"array({digest}, base64(unhex({digest})), regexp_replace(base64(unhex({digest})), '[+/=]', ''))")).alias("string"),
        F.lit(True).alias("random"),
    )
    return ordinary.unionByName(random)


def find_secrets(text: Column, ratios: np.ndarray, margin: float = 0.7) -> Column:
    """Struct of ``n_assign``, ``n_access``, ``n_hex``, ``known`` and ``spans`` of a text.

    ``known`` and ``spans`` list ``kind:start:end`` (code points, end exclusive)
    by start, then kind, joined by commas. ``spans`` adds to the known secrets
    strings of 20 characters or more that overlap none of them and whose log-likelihood
    ratio is above ``margin`` a character. Null and empty texts have none.
    """

    def prepare():
        table = ratios.astype(np.float64)

        def looks_random(string: str) -> bool:
            codes = np.frombuffer(string.encode("ascii"), np.uint8)
            return table[codes[:-1], codes[1:]].mean() > margin

        def one(text: bytes) -> tuple:
            text = text.decode("utf-8", "replace")
            known = known_secrets(text)
            spans = list(known)
            for m in _CANDIDATE.finditer(text):
                if looks_random(m.group()) and not any(a < m.end() and m.start() < b for a, _, b in known):
                    spans.append((m.start(), 3, m.end()))
            joined = [",".join(f"{KINDS[kind]}:{a}:{b}" for a, kind, b in sorted(found)) for found in (known, spans)]
            return *(sum(kind == k for _, kind, _ in known) for k in range(3)), *joined

        return one

    return per_text(prepare, "n_assign: long, n_access: long, n_hex: long, known: string, spans: string")(text)
