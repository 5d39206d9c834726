"""Pack documents into as few fixed-length sequences as possible.

A grouping genetic algorithm in the sense of Falkenauer: the genes are whole
bins. Crossover takes well-filled bins over from another parent, drops the
bins that hold any of the same pieces, and puts the pieces this sets free
back where they fit best.

The pieces are dealt into blocks of bounded size. Each block is evolved by
several islands with populations of their own; between epochs every island's
elite migrates to the next island of the block. No task sees more than one
block, and blocks hold the same number of pieces at any corpus size.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoppulse.llm.pieces import library_encoder
from shoppulse.session import shared_dir

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def best_fit(sizes: list[int], pieces: list[int], bins: list[list[int]], room: list[int], capacity: int) -> None:
    """Put pieces, largest first, each into the bin it fills most, or a new one. Changes bins and room."""
    by_room: dict[int, list[int]] = {}
    rooms = 0  # bit r is set if some bin has room r
    for b, r in enumerate(room):
        if r:
            by_room.setdefault(r, []).append(b)
            rooms |= 1 << r
    for i in sorted(pieces, key=sizes.__getitem__, reverse=True):
        size = sizes[i]
        fitting = rooms >> size
        if fitting:
            r = size + (fitting & -fitting).bit_length() - 1
            b = by_room[r].pop()
            if not by_room[r]:
                rooms ^= 1 << r
        else:
            r, b = capacity, len(bins)
            bins.append([])
            room.append(capacity)
        bins[b].append(i)
        room[b] = left = r - size
        if left:
            by_room.setdefault(left, []).append(b)
            rooms |= 1 << left


def merit(room: list[int], capacity: int) -> float:
    """Fewer bins first; among equals, fuller bins: emptiness gathered in few bins can still be removed."""
    return -len(room) + sum((r / capacity) ** 2 for r in room) / (len(room) + 1)


def crossover(sizes: list[int], mother: list[list[int]], father: list[list[int]], capacity: int, rng) -> list[list[int]]:
    """Mother's bins with a share of father's fullest bins injected whole."""
    fill = [sum(map(sizes.__getitem__, b)) for b in father]
    best = sorted(range(len(father)), key=fill.__getitem__, reverse=True)
    well_filled = best[: max(1, len(best) // 2)]
    injected = [father[b] for b in well_filled if rng.random() < 0.5] or [father[best[0]]]
    taken = set().union(*injected)
    bins, displaced = list(map(list, injected)), []
    spare = []
    for b in mother:
        if taken.isdisjoint(b):
            spare.append(b)
        else:
            displaced += [i for i in b if i not in taken]
    # The emptiest of the untouched bins are dissolved as well, so that their pieces can close gaps.
    spare.sort(key=lambda b: sum(map(sizes.__getitem__, b)))
    loose = max(1, len(spare) // 20) if spare else 0
    for b in spare[:loose]:
        displaced += b
    bins += [list(b) for b in spare[loose:]]
    room = [capacity - sum(map(sizes.__getitem__, b)) for b in bins]
    best_fit(sizes, displaced, bins, room, capacity)
    return bins


def evolve(sizes: list[int], population: list[list[list[int]]], generations: int, capacity: int, rng) -> list[list[list[int]]]:
    """Steady-state evolution: each child replaces the worst packing if it is better. Best first."""
    ranked = sorted(((merit([capacity - sum(map(sizes.__getitem__, b)) for b in p], capacity), k, p) for k, p in enumerate(population)), reverse=True)
    least = -(-sum(sizes) // capacity)
    for k in range(generations):
        if len(ranked[0][2]) <= least or len(ranked) < 2:
            break
        a, b = rng.choice(len(ranked), 2, replace=False)
        child = crossover(sizes, ranked[min(a, b)][2], ranked[max(a, b)][2], capacity, rng)
        value = merit([capacity - sum(map(sizes.__getitem__, b)) for b in child], capacity)
        if value > ranked[-1][0]:
            ranked[-1] = (value, len(population) + k, child)
            ranked.sort(reverse=True)
    return [p for _, _, p in ranked]


def first_packings(sizes: list[int], count: int, capacity: int, rng) -> list[list[list[int]]]:
    """One packing by best fit from the largest piece down, the others after a random start."""
    out = []
    for k in range(count):
        bins: list[list[int]] = []
        room: list[int] = []
        order = rng.permutation(len(sizes)).tolist()
        early = len(order) // 4 if k else 0
        for i in range(0, early, 64):
            best_fit(sizes, order[i : min(i + 64, early)], bins, room, capacity)
        best_fit(sizes, order[early:], bins, room, capacity)
        out.append(bins)
    return out


def _bins(places: np.ndarray) -> list[list[int]]:
    """Bins as lists of piece numbers, from the bin number of each piece."""
    order = np.argsort(places, kind="stable")
    return [b.tolist() for b in np.split(order, np.flatnonzero(np.diff(places[order])) + 1)] if len(places) else []


def _places(bins: list[list[int]], n: int) -> np.ndarray:
    out = np.empty(n, np.int32)
    for b, pieces in enumerate(bins):
        out[pieces] = b
    return out


ISLAND = "block long, island int, parent int, merit double, keys binary, sizes binary, places binary"


def pack_blocks(pieces: DataFrame, blocks: int, capacity: int, islands: int, epochs: int, population: int, generations: int) -> DataFrame:
    """Evolve a packing of every block; returns key, length, block, bin, offset and the bin's fill.

    pieces has key (unique) and length. The key decides the block.
    """

    def settle(group: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        """The first generation of one island."""
        rows = rows.sort_values("key")
        keys, sizes = rows["key"].to_numpy(np.int64), rows["length"].to_numpy(np.int64)
        rng = np.random.default_rng([int(group[0]), int(group[1])])
        packings = first_packings(sizes.tolist(), population, capacity, rng)
        return live(group, keys, sizes, packings, rng)

    def live(group: tuple, keys: np.ndarray, sizes: np.ndarray, packings: list, rng) -> pd.DataFrame:
        ranked = evolve(sizes.tolist(), packings, generations, capacity, rng)
        values = [merit([capacity - int(sizes[b].sum()) for b in p], capacity) for p in ranked]
        return pd.DataFrame({
            "block": group[0], "island": group[1], "parent": range(len(ranked)), "merit": values, "keys": keys.tobytes(),
            "sizes": sizes.tobytes(), "places": [_places(p, len(keys)).tobytes() for p in ranked],
        })

    def go_on(group: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        """A later epoch: the island's packings and the elite that came from its neighbour."""
        rows = rows.sort_values(["merit", "places"], ascending=False)
        keys, sizes = np.frombuffer(rows["keys"].iloc[0], np.int64), np.frombuffer(rows["sizes"].iloc[0], np.int64)
        packings = [_bins(np.frombuffer(p, np.int32)) for p in rows["places"].drop_duplicates()]
        return live(group, keys, sizes, packings, np.random.default_rng([int(group[0]), int(group[1]), len(packings)]))

    def lay_out(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for block, keys, sizes, places in zip(batch["block"], batch["keys"], batch["sizes"], batch["places"]):
                rows = pd.DataFrame({"key": np.frombuffer(keys, np.int64), "length": np.frombuffer(sizes, np.int64), "bin": np.frombuffer(places, np.int32)})
                together = rows.groupby("bin")["length"]
                yield rows.assign(block=block, offset=together.cumsum() - rows["length"], fill=together.transform("sum"))

    dealt = pieces.select(
        "key", "length", F.pmod(F.xxhash64("key"), F.lit(blocks)).alias("block"), F.explode(F.sequence(F.lit(0), F.lit(islands - 1))).alias("island")
    )
    state = dealt.groupBy("block", "island").applyInPandas(settle, ISLAND)
    for _ in range(epochs - 1):
        to_next = F.array(F.col("island"), F.pmod(F.col("island") + 1, F.lit(islands)))
        homes = F.when(F.col("parent") == 0, to_next).otherwise(F.array("island"))
        state = state.withColumn("island", F.explode(F.array_distinct(homes))).groupBy("block", "island").applyInPandas(go_on, ISLAND)
    best = state.where("parent = 0").groupBy("block").agg(F.max_by(F.struct("keys", "sizes", "places"), F.struct("merit", "island")).alias("best"))
    return best.select("block", "best.*").mapInPandas(lay_out, "key long, length long, bin int, block long, offset long, fill long")


def cut_into_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int) -> DataFrame:
    """Pieces of at most capacity tokens: every document's ids and end_id, cut from the end so that only the first may be shorter."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = library_encoder(tokenizer, True)
        last = np.array([end_id], np.uint32)
        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch["doc_id"], encoder.texts(batch["text"].tolist())):
                ids = np.append(ids, last).astype("<u4")
                edges = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
                rows += [(doc_id, k, a, b - a, zlib.crc32(ids[a:b])) for k, (a, b) in enumerate(zip(edges, edges[1:]))]
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInPandas(cut, PIECES)


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    capacity: int = 2048,
    end_id: int = 0,
    block_pieces: int = 16_384,
    islands: int = 2,
    epochs: int = 2,
    population: int = 4,
    generations: int = 12,
) -> DataFrame:
    """Place every document's tokens in sequences of at most capacity tokens.

    docs has doc_id and text (null: empty); other columns are not read, and
    repeated rows are packed once each. Returns one row per piece: doc_id,
    piece, start, length, ids_crc32, sequence_id and offset. An empty table
    gives no rows; an empty text gives one piece that holds only end_id.

    Blocks keep their full bins. Pieces of the others are dealt anew among
    fewer blocks, until one block holds all that is left.
    """
    shared_dir(docs.sparkSession)
    # A checkpoint fixes the partitions, and with them the keys.
    pieces = cut_into_pieces(docs, tokenizer, capacity, end_id).checkpoint().withColumn("key", F.monotonically_increasing_id())
    whole = pieces.where(F.col("length") == capacity)
    placed = whole.select("key", (-1 - F.col("key")).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    rest = pieces.where(F.col("length") < capacity).select("key", "length")
    left, before = rest.count(), 0
    while left:
        blocks = -(-left // block_pieces)
        packed = pack_blocks(rest, blocks, capacity, islands, epochs, population, generations).checkpoint()
        full = F.col("fill") >= capacity - capacity // 200
        loose = packed.where(~full).count() if blocks > 1 else 0
        done = packed.where(full) if 0 < loose <= left // 2 else packed
        number = (F.lit(before) + F.col("block")) * block_pieces * 2 + F.col("bin")
        placed = placed.unionByName(done.select("key", number.cast("long").alias("sequence_id"), "offset"))
        if done is packed:
            break
        rest, left, before = packed.where(~full).select("key", "length"), loose, before + blocks
    return pieces.join(placed, "key").drop("key")
