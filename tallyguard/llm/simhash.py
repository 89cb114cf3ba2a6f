"""Near-duplicate texts by SimHash fingerprints, found through segment bit counts.

A text's fingerprint keeps, for each of 64 bits, what more than half of its
word shingles have there.  Two texts are linked when their fingerprints differ
in at most ``MAX_BITS`` bits, and a group is everything reachable over links.

Searching for such pairs never compares all fingerprints.  Each 32-bit half of
a fingerprint is mapped to the bit counts of its segments: every two neighbouring
bits are one, so segments overlap and unlike halves rarely have equal counts.  A
differing bit moves the counts of its two segments by one, which bounds the
Manhattan distance of linked halves, and of at most three differing bits one half
has at most one.  So a linked pair always meets in a cell of the grid of counts when each
fingerprint also visits the cells that one more bit would lead to; pairs that
meet are then compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyguard.llm.common import connected_components, cut

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
HASHED_AT_ONCE = 1 << 16


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The unsigned 64-bit fingerprint of a UTF-8 text; zero if it has no words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(64, np.int64)
    for at in range(0, n, HASHED_AT_ONCE):
        part = words[at : min(n, at + HASHED_AT_ONCE) + shingle_words - 1]
        shingles = map(b" ".join, zip(*(part[i:] for i in range(shingle_words)))) if len(words) > shingle_words else [b" ".join(words)]
        hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in shingles), "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``(doc_id, bits)`` per row of ``docs``: the fingerprint as a signed long."""

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.array([fingerprint(text.as_py(), shingle_words) for text in batch["text"]], np.uint64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(bits.view(np.int64))], ["doc_id", "bits"])

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(per_batch, "doc_id long, bits long")


def _cells(bits: DataFrame) -> DataFrame:
    """Both halves of each fingerprint with the bit counts of their 31 segments, two bits of the cell each."""
    half = F.explode(F.array(*(F.struct(F.lit(h).alias("half"), F.shiftrightunsigned("bits", 32 * h).bitwiseAND(F.lit(0xFFFFFFFF)).alias("part")) for h in (0, 1))))
    counts = lambda part: part.bitwiseAND(F.lit(0x55555555)) + F.shiftright(part, 1).bitwiseAND(F.lit(0x55555555))
    inner = F.shiftright("part", 1).bitwiseAND(F.lit(0x3FFFFFFF))
    return bits.select("bits", half.alias("h")).select("bits", "h.*").withColumn("cell", counts(F.col("part")) + F.shiftleft(counts(inner), 32))


def _one_more(bit: int) -> int:
    """What setting ``bit`` of a half adds to its cell; the first and the last bit lie in one segment only."""
    return (1 << bit // 2 * 2) + (1 << 32 + (bit - 1) // 2 * 2 if 0 < bit < 31 else 0)


def candidate_pairs(bits: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs ``(a, b)`` of the distinct fingerprints ``bits`` that meet in a cell, all linked ones among them."""
    if not 0 <= max_bits <= 3:
        raise ValueError("max_bits must be 0 to 3: one half of the fingerprint may differ in one bit at most")
    home = _cells(bits)
    # Of two halves that differ in one bit, the one without it visits the other.
    steps = [F.when(F.col("part").bitwiseAND(F.lit(1 << bit)) == 0, F.col("cell") + F.lit(_one_more(bit))) for bit in range(32 if max_bits > 1 else 0)]
    visits = home.select(F.col("bits").alias("a"), "half", F.posexplode(F.array_compact(F.array("cell", *steps))).alias("step", "cell"))
    homes = home.select(F.col("bits").alias("b"), "half", "cell")
    once = (F.col("step") > 0) | (F.col("a") < F.col("b"))
    return visits.join(homes, (visits.half == homes.half) & (visits.cell == homes.cell) & once).select("a", "b")


def linked_fingerprints(bits: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs ``(a, b)``, ``a < b``, of the distinct fingerprints ``bits`` that differ in at most ``max_bits`` bits."""
    near = candidate_pairs(bits, max_bits).where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)
    return near.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Near-duplicate groups: ``(doc_id, fingerprint, component_id)``, one row per row of ``docs``.

    ``fingerprint`` is 16 lowercase hex digits and ``component_id`` the smallest
    doc_id of the group.  A null text counts as empty; texts without words share
    the zero fingerprint and are linked like any others.  A row without doc_id
    takes part and gets the smallest id of its group, null if it has none.
    """
    prints = cut(fingerprints(docs, shingle_words))
    distinct = cut(prints.groupBy("bits").agg(F.min("doc_id").alias("first_id")))
    groups = connected_components(linked_fingerprints(distinct.select("bits"), max_bits)).withColumnRenamed("node", "bits")
    member = distinct.join(groups, "bits", "left").withColumn("component", F.coalesce("component", "bits"))
    lowest = member.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = member.join(lowest, "component").select("bits", "component_id")
    return prints.join(named, "bits").select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
