"""Near-duplicate documents by SimHash, linked through the anchors of a covering code.

Anchors are the words of a perfect Hamming code on 63 of the 64 fingerprint
bits, with the last bit free: every 64-bit word lies within one bit of exactly
one anchor. Two fingerprints that differ in at most two bits have a midpoint
within one bit of each, so both lie within two bits of the midpoint's anchor.
Each fingerprint is therefore sent to its anchors within two bits (2 or 33 of
them) and fingerprints are compared per anchor only. An anchor has at most
2,081 words within two bits, so no group grows with the data, and unrelated
fingerprints practically never meet.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.llm.components import connected_groups
from eventide.llm.text import per_text, stored

SEED = 42

# Bit k of a word's syndrome is the parity of the positions (1 to 63) whose number has bit k.
_PARITY_MASKS = [sum(1 << (p - 1) for p in range(1, 64) if p >> k & 1) for k in range(6)]


# Midpoints between an anchor and a fingerprint, as positions (1 to 63) where they differ from the anchor; 0 is
# the anchor itself. ``d`` holds the bits at these positions in which the two differ, ``others`` all but its lowest.
_MIDPOINTS = """case
    when fingerprint = anchor then sequence(0, 63)
    else filter(array(
        if(bit_count(fingerprint ^ anchor) = 1, 0, null),
        if(d = 0, null, bit_count(d ^ (d - 1))),
        if(others = 0, null, bit_count(others ^ (others - 1)))
    ), m -> m is not null) end"""


def majority_bits(hashes: np.ndarray) -> int:
    """The signed 64-bit number whose bits are set in over half of ``hashes``; 0 for none."""
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[start : start + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += np.add.reduce(bits, axis=0, dtype=np.uint32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """SimHash (long) of the XXH64 of a text's lower-cased word shingles, repeats included.

    A text of fewer words is one shingle; a null text or one without words has fingerprint 0.
    """

    def prepare():
        digest = xxhash.xxh64_intdigest

        def one(text: bytes) -> int:
            words = text.lower().split()
            if not words:
                return 0
            joined, size = b" ".join(words), min(shingle_words, len(words))
            ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
            starts = np.concatenate(([0], ends[:-1] + 1))[: len(words) - size + 1]
            spans = zip(starts.tolist(), ends[size - 1 :].tolist())
            return majority_bits(np.fromiter((digest(joined[a:b], SEED) for a, b in spans), np.uint64, len(starts)))

        return one

    return per_text(prepare, "long")(text)


def _flip(position: str) -> str:
    """SQL for a word with only the bit at ``position`` (1 to 63) set; none for 0."""
    return f"if({position} = 0, 0L, shiftleft(1L, {position} - 1))"


def links_within_two_bits(fingerprints: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` that connect all of the distinct ``fingerprint`` values at most two bits apart.

    Values around a common midpoint are linked to the smallest of them, so the
    number of links grows with the number of values and not with their pairs.
    """
    syndrome = " + ".join(f"shiftleft(bit_count(fingerprint & {mask}L) % 2, {k})" for k, mask in enumerate(_PARITY_MASKS))
    sent = (
        fingerprints.select("fingerprint", F.expr(f"cast({syndrome} as int)").alias("s"))
        .select("fingerprint", "s", F.explode(F.expr("sequence(0, 64)")).alias("i"))
        .where("i = 64 or i < (i ^ s) or (i = 0 and s = 0)")
        .select(
            "fingerprint",
            F.expr(
                f"fingerprint ^ if(i = 64, {_flip('s')} ^ shiftleft(1L, 63), {_flip('i')} ^ {_flip('(i ^ s)')})"
            ).alias("anchor"),
        )
    )
    together = sent.withColumn("n", F.count("*").over(Window.partitionBy("anchor"))).where("n > 1")
    around = (
        together.withColumn("d", F.expr("(fingerprint ^ anchor) & 9223372036854775807L"))
        .withColumn("others", F.expr("if(d = 0, 0L, d & (d - 1))"))
        .select("anchor", "fingerprint", F.explode(F.expr(_MIDPOINTS)).alias("m"))
        .withColumn("first", F.min("fingerprint").over(Window.partitionBy("anchor", "m")))
    )
    return around.where("fingerprint <> first").select(F.col("fingerprint").alias("a"), F.col("first").alias("b")).distinct()


def near_duplicate_groups(documents: DataFrame) -> DataFrame:
    """Add ``component_id`` to rows of ``doc_id`` and ``fingerprint`` (long).

    Fingerprints at most two bits apart are linked; ``component_id`` is the
    smallest ``doc_id`` reachable, itself included (null ids count only where a
    group has no other). Copies and empty texts share a fingerprint and so a
    group. Repeated rows stay repeated; an empty table gives an empty result.
    """
    documents = stored(documents.select("doc_id", "fingerprint"), "fingerprints")
    classes = documents.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    linked = classes.join(connected_groups(links_within_two_bits(classes)).withColumnRenamed("node", "fingerprint"), "fingerprint")
    smallest = linked.groupBy("root").agg(F.min("first_id").alias("group_id"))
    linked = stored(linked.join(smallest, "root").select("fingerprint", "group_id"), "linked-fingerprints")
    ids = classes.join(linked, "fingerprint", "left").select(
        "fingerprint", F.coalesce("group_id", "first_id").alias("component_id")
    )
    return documents.join(ids, "fingerprint").select("doc_id", "fingerprint", "component_id")


def one_per_group(documents: DataFrame) -> DataFrame:
    """The rows of ``documents`` (``text``) without near duplicates: one row of each group stays.

    Null and empty texts are copies of each other; a single one stays.
    """
    read = documents.select(
        F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc"), fingerprint(F.col("text")).alias("fingerprint")
    )
    read = stored(read, "fingerprinted-documents")
    grouped = near_duplicate_groups(read.select(F.col("row").alias("doc_id"), "fingerprint"))
    others = stored(grouped.where("doc_id <> component_id").select(F.col("doc_id").alias("row")), "near-duplicates")
    return read.join(others, "row", "left_anti").select("doc.*")
