"""How document filters overlap, and what each of them contributes.

Every document is reduced to the set of filters that it fails. From the
counts of these sets follows how many documents any coalition of filters
removes, and from differences between coalitions what each filter removes in
any order. Shapley values solve a least-squares problem over all coalitions
exactly, in rational numbers.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from fractions import Fraction
from itertools import permutations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Too short, repetitive, many capitals, odd symbols, a copy of an earlier document.
FILTERS = "ABCDE"
COPY = 1 << FILTERS.index("E")
ALL = (1 << len(FILTERS)) - 1

_CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_SYMBOLS = b"#$%&*|"


def failed_alone(text: str) -> int:
    """The filters A to D that a text fails, as bits."""
    data = text.encode()
    words = data.split()
    fails = (
        len(words) < 200,
        100 * len(set(words)) < 50 * len(words),
        100 * (len(data) - len(data.translate(None, _CAPITALS))) > 2 * len(text),
        len(data.translate(None, _SYMBOLS)) < len(data),
    )
    return sum(1 << i for i, f in enumerate(fails) if f)


def shapley_weights(players: int) -> list[list[Fraction]]:
    """For every player, the weight of every coalition's worth in the player's Shapley value.

    The values are those that fit the worth of all coalitions best, weighted
    by the Shapley kernel, and add up to the worth of all players together.
    The normal equations are linear in the worths, so they are solved once for
    each of these at the same time.
    """
    everyone = (1 << players) - 1
    kernel = {}
    for c in range(1, everyone):
        size = c.bit_count()
        kernel[c] = Fraction(players - 1, math.comb(players, size) * size * (players - size))

    def among(c: int, *who: int) -> bool:
        return all(c >> i & 1 for i in who)

    # A row for each player and one for the constraint: the unknowns are the values and a multiplier.
    rows = [
        [sum((w for c, w in kernel.items() if among(c, i, j)), Fraction(0)) for j in range(players)]
        + [Fraction(1)]
        + [kernel[c] if c in kernel and among(c, i) else Fraction(0) for c in range(everyone + 1)]
        for i in range(players)
    ]
    rows.append([Fraction(1)] * players + [Fraction(0)] + [Fraction(int(c == everyone)) for c in range(everyone + 1)])
    for i in range(players + 1):
        pivot = next(r for r in range(i, players + 1) if rows[r][i])
        rows[i], rows[pivot] = rows[pivot], rows[i]
        rows[i] = [x / rows[i][i] for x in rows[i]]
        for r in range(players + 1):
            if r != i and rows[r][i]:
                factor = rows[r][i]
                rows[r] = [x - factor * y for x, y in zip(rows[r], rows[i])]
    return [row[players + 1 :] for row in rows[:players]]


def failures(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents counted by part, failed filters (bits), good and toxic.

    docs has doc_id, text and source. Texts never leave the task that reads
    them; copies are found by a digest of 256 bits.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({
                "doc_id": batch["doc_id"],
                "part": batch["part"],
                "failed": [failed_alone(t) for t in batch["text"]],
                "digest": [hashlib.sha256(t.encode()).digest() for t in batch["text"]],
            })

    texts = docs.select(
        F.col("doc_id").cast("string").alias("doc_id"), F.coalesce("source", F.lit("")).alias("part"), F.coalesce("text", F.lit("")).alias("text")
    )
    judged = texts.mapInPandas(run, "doc_id string, part string, failed int, digest binary").withColumn("doc_id", F.col("doc_id").cast("long"))
    marks = labels.groupBy("doc_id").agg(*[F.coalesce(F.max(F.col(c) == 1), F.lit(False)).alias(c) for c in ("quality", "toxic")])
    marked = judged.join(marks, "doc_id", "left").select(
        "doc_id", "part", "failed", "digest", *[F.coalesce(c, F.lit(False)).alias(c) for c in ("quality", "toxic")]
    )
    kind = ["digest", "part", "failed", "quality", "toxic"]
    rows = marked.groupBy("doc_id", *kind).agg(F.count("*").alias("n"))
    # All copies of a text in one part become one row here, however many there are.
    copies = rows.groupBy(*kind).agg(
        F.sum("n").alias("n"),
        F.coalesce(F.sum(F.when(F.col("doc_id").isNull(), F.col("n"))), F.lit(0)).alias("nameless"),
        F.min(F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "n"))).alias("first"),
    ).checkpoint()
    originals = copies.groupBy("digest").agg(F.min("first.doc_id").alias("original"))
    original = F.when(F.col("first.doc_id") == F.col("original"), F.col("first.n")).otherwise(0)
    kept = F.col("nameless") + original
    split = F.array(
        F.struct(F.col("failed"), kept.alias("n")), F.struct((F.col("failed") + COPY).alias("failed"), (F.col("n") - kept).alias("n"))
    )
    told = copies.join(originals, "digest").select("part", "quality", "toxic", F.inline(split))
    return told.groupBy("part", "failed", "quality", "toxic").agg(F.sum("n").alias("n"))


def _bits(order: str, upto: Column) -> Column:
    """The filters that stand in the first upto places of an order."""
    return sum((F.when(F.instr(order, f) <= upto, 1 << i).otherwise(0) for i, f in enumerate(FILTERS)), F.lit(0))


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What every filter removes at every step of every order in which the filters can be applied.

    docs has doc_id, text (null: empty) and source (null: the part with the
    empty name); labels has doc_id, quality and toxic. Other columns are not
    read. Of equal texts, the rows with the smallest doc_id are originals, and
    rows without doc_id are no copies. If a doc_id has several labels, one
    mark is enough. Returns for each part, filter_order and step: kept,
    removed, redundant, unique_fails, good_lost, toxic_lost and shapley, the
    filter's removals summed over all orders. Without documents the result is
    empty.
    """
    kinds = failures(docs, labels)
    hit = F.when((F.col("failed").bitwiseAND(F.col("coalition"))) != 0, F.col("n")).otherwise(0)
    removed = kinds.select("*", F.explode(F.sequence(F.lit(0), F.lit(ALL))).alias("coalition")).groupBy("part", "coalition").agg(
        F.sum("n").alias("documents"),
        F.sum(hit).alias("removed"),
        F.sum(F.when(F.col("quality"), hit).otherwise(0)).alias("good"),
        F.sum(F.when(F.col("toxic"), hit).otherwise(0)).alias("toxic"),
    )
    # Worth of the coalitions 0 to 31 of each part, in this order.
    tables = removed.groupBy("part").agg(
        F.max("documents").alias("documents"), F.sort_array(F.collect_list(F.struct("coalition", "removed", "good", "toxic"))).alias("worth")
    )
    orders = math.factorial(len(FILTERS))
    shares = F.array(*[
        sum((F.col("worth")[c]["removed"] * int(w * orders) for c, w in enumerate(weights) if w), F.lit(0)) for weights in shapley_weights(len(FILTERS))
    ])
    steps = tables.select(
        "*", shares.alias("shares"), F.explode(F.array(*[F.lit("".join(o)) for o in permutations(FILTERS)])).alias("filter_order")
    ).select("*", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))).alias("step"))
    own = F.instr(F.lit(FILTERS), F.substring("filter_order", F.col("step"), F.lit(1))) - 1
    steps = steps.select(
        "*", own.alias("own"), _bits("filter_order", F.col("step") - 1).alias("before"), _bits("filter_order", F.col("step")).alias("after")
    )

    def gain(what: str, low: Column, high: Column) -> Column:
        return F.col("worth")[high][what] - F.col("worth")[low][what]

    before, after = F.col("before"), F.col("after")
    alone = after - before
    return steps.select(
        "part", "filter_order", "step",
        (F.col("documents") - F.col("worth")[after]["removed"]).alias("kept"),
        gain("removed", before, after).alias("removed"),
        (F.col("worth")[alone]["removed"] - gain("removed", before, after)).alias("redundant"),
        gain("removed", F.lit(ALL) - alone, F.lit(ALL)).alias("unique_fails"),
        gain("good", before, after).alias("good_lost"),
        gain("toxic", before, after).alias("toxic_lost"),
        F.col("shares")[F.col("own")].cast("long").alias("shapley"),
    )
