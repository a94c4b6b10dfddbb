"""Sets of 64-bit hashes as a bit array of fixed size, for tasks that skip what can't matter.

A filter never misses a hash of its set. The more hashes there are, the more
others pass too, so whoever uses one has to check what passes.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Two bits per hash among 67 million: 8 MB, of which 4 million hashes set about a tenth.
_PLACE_BITS = 26


def hash_filter(hashes: DataFrame) -> np.ndarray:
    """The filter of the column ``hash`` (long; nulls ignored), as 64-bit words.

    Spark merges the bits, so the caller receives at most one million numbers.
    """
    places = hashes.where("hash is not null").select(
        F.explode(F.expr(f"array(hash & {(1 << _PLACE_BITS) - 1}L, shiftrightunsigned(hash, {64 - _PLACE_BITS}))")).alias("place")
    )
    words = places.groupBy(F.expr("shiftright(place, 6)").alias("word")).agg(
        F.expr("bit_or(shiftleft(1L, cast(place & 63 as int)))").alias("bits")
    )
    merged = words.toArrow()
    bits = np.zeros(1 << (_PLACE_BITS - 6), np.uint64)
    bits[merged["word"].to_numpy()] = merged["bits"].to_numpy().view(np.uint64)
    return bits


def passes(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each of the unsigned ``hashes`` may be in the filter's set."""
    found = np.ones(len(hashes), bool)
    for place in (hashes & np.uint64((1 << _PLACE_BITS) - 1), hashes >> np.uint64(64 - _PLACE_BITS)):
        found &= (bits[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)
    return found
