"""Near duplicates by SimHash: fingerprints that differ in at most three bits.

Pairs meet in the middle. Two fingerprints that differ in three bits have one
variant in common that is one flipped bit away from the one and two from the
other; those that differ in one or two bits meet after one flip each. So every
fingerprint emits its variants, and a shuffle on the variants brings all links
together: no fingerprint is compared with all others, and no variant gathers
more than the few fingerprints around it, however many copies a document has.

Two bits differ in parity from one: of a pair three bits apart, one
fingerprint has an even number of set bits. It flips the two bits, the odd one
flips one. Two of any three bits lie in the same half of the fingerprint, so
the even side flips pairs within a half only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoppulse.operators.graph import connected_components
from shoppulse.session import shared_dir

BITS = 64
SEED = 42


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


#: What to combine a fingerprint with to flip each single bit, and each pair of bits by the half it lies in.
SINGLE_FLIPS = [_signed(1 << i) for i in range(BITS)]
PAIR_FLIPS = [[_signed(1 << i | 1 << j) for i in range(32 * h, 32 * h + 32) for j in range(32 * h, i)] for h in (0, 1)]


def fingerprint(text: str, shingle_words: int = 3) -> int:
    """SimHash of a text's word shingles, as a signed 64-bit integer; 0 for a text without words.

    A bit is set if it is set in more than half of the shingles' hashes,
    repeats included. A text of fewer words is one shingle.
    """
    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = [b" ".join(words[i : i + shingle_words]) for i in range(max(1, len(words) - shingle_words + 1))]
    set_bits = np.zeros(BITS, np.int64)
    for at in range(0, len(joined), 8192):
        some = joined[at : at + 8192]
        hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in some), "<u8", len(some))
        bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, BITS)
        set_bits += bits.sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * set_bits > len(joined), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """doc_id and the fingerprint of its whole text (null: empty)."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "fp": [fingerprint(t, shingle_words) for t in batch["text"]]})

    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInPandas(run, "doc_id long, fp long")


def _flipped(fp: str, flips: list[int]):
    return F.explode(F.transform(F.lit(flips), lambda m: F.col(fp).bitwiseXOR(m)))


def links(fps: DataFrame, max_bits: int = 3) -> DataFrame:
    """Edges src, dst between distinct fingerprints (column fp) that connect all within max_bits (1 to 3).

    Not every pair gets an edge of its own: the fingerprints around a variant
    are linked to one of them, each within max_bits of it.
    """
    if not 1 <= max_bits <= 3:
        raise ValueError("max_bits must be 1, 2 or 3")
    if max_bits == 1:
        ball = fps.where(F.bit_count("fp") % 2 == 1).select("fp", _flipped("fp", SINGLE_FLIPS).alias("other"))
        return ball.join(fps.select(F.col("fp").alias("other")), "other").select(F.col("fp").alias("src"), F.col("other").alias("dst"))
    ball = fps.select("fp", _flipped("fp", [0, *SINGLE_FLIPS]).alias("variant"))
    near = ball.withColumn("hub", F.min("fp").over(Window.partitionBy("variant"))).where("fp != hub").select(F.col("fp").alias("src"), F.col("hub").alias("dst"))
    if max_bits == 2:
        return near.distinct()
    # Only fingerprints whose unflipped halves nearly agree can be three bits apart; the others need not emit pairs.
    half = lambda c, h: F.shiftrightunsigned(c, 32) if h == 0 else c.bitwiseAND(F.lit(0xFFFFFFFF))
    even, odd = (fps.where(F.bit_count("fp") % 2 == p) for p in (0, 1))
    kept = F.explode(F.array(*(F.struct(F.lit(h).alias("side"), half(F.col("fp"), h).alias("rest")) for h in (0, 1))))
    even_halves = even.select("fp", kept.alias("k")).select("fp", "k.*")
    small_flips = F.lit([0, *(1 << i for i in range(32))])
    odd_halves = odd.select("fp", kept.alias("k")).select("fp", "k.side", F.explode(F.transform(small_flips, lambda m: F.col("k.rest").bitwiseXOR(m))).alias("rest"))
    keys = ["side", "rest"]
    evens = even_halves.join(odd_halves.select(*keys).distinct(), keys, "left_semi")
    odds = odd_halves.join(even_halves.select(*keys).distinct(), keys, "left_semi").select("fp").distinct()
    two_off = evens.select("fp", F.explode(F.transform(F.when(F.col("side") == 0, F.lit(PAIR_FLIPS[0])).otherwise(F.lit(PAIR_FLIPS[1])), lambda m: F.col("fp").bitwiseXOR(m))).alias("variant"))
    one_off = odds.select("fp", _flipped("fp", SINGLE_FLIPS).alias("variant")).groupBy("variant").agg(F.min("fp").alias("hub"))
    far = two_off.join(one_off, "variant").select(F.col("fp").alias("src"), F.col("hub").alias("dst"))
    return near.unionByName(far.where(F.bit_count(F.col("src").bitwiseXOR(F.col("dst"))) <= max_bits)).distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """Groups of documents linked by fingerprints at most max_bits apart.

    docs has doc_id and text (null: empty); other columns are not read.
    Returns one row per input row: doc_id, fp (signed 64-bit) and
    component_id, the smallest doc_id that links reach, itself included.
    Documents without words share fingerprint 0 and are linked like any other.
    """
    shared_dir(docs.sparkSession)
    prints = fingerprints(docs, shingle_words).checkpoint()
    firsts = prints.groupBy("fp").agg(F.min("doc_id").alias("first_id")).checkpoint()
    linked = connected_components(links(firsts.select("fp"), max_bits)).select(F.col("node").alias("fp"), "component")
    groups = firsts.join(linked, "fp", "left").select("fp", "first_id", F.coalesce("component", "fp").alias("component"))
    smallest = groups.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = groups.join(smallest, "component").select("fp", "component_id")
    return prints.join(named, "fp").select("doc_id", "fp", "component_id")
