"""Remove text that repeats: every byte string of a given length that starts in two places.

Sorting all suffixes of a corpus would move it many times over. Only suffixes
that start at anchors are compared: in every string of the wanted length, the
32 bytes with the least hash are an anchor, so equal strings have an anchor at
the same place. Anchors with equal surroundings settle each other by hash.
What remains are the edges of repeated passages. There the suffixes behind
the anchors are sorted deep-shallow (Manzini and Ferragina): multikey
quicksort up to a shallow depth, then a blind trie for suffixes that still
agree. Where sorted neighbours part tells how far each match reaches.
"""

from __future__ import annotations

from bisect import bisect
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoppulse.session import new_work_dir, shared_dir

GRAM = 32
SHALLOW = 64
#: Different surroundings of one anchor that a task sorts; more are counted string by string in Spark.
MOST_SORTED = 1 << 15
FACTORS = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93)]


def _sliding(values: np.ndarray, width: int, reduce: np.ufunc, fill: int) -> np.ndarray:
    """reduce over every run of width values, in linear time."""
    n = len(values)
    blocks = np.concatenate([values, np.full(-n % width, fill, values.dtype)]).reshape(-1, width)
    ahead = reduce.accumulate(blocks, axis=1).ravel()
    behind = reduce.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return reduce(behind[: n - width + 1], ahead[width - 1 : n])


def anchors(data: bytes, length: int) -> np.ndarray:
    """Places of the anchors; every string of length bytes holds one, chosen by its bytes alone."""
    n = len(data) - GRAM + 1
    if len(data) < length:
        return np.empty(0, np.int64)
    eight = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    h = sum(eight[8 * k : 8 * k + n] * f for k, f in enumerate(FACTORS))
    h ^= h >> np.uint64(29)
    h *= FACTORS[0]
    h ^= h >> np.uint64(32)
    width = length - GRAM + 1
    least = _sliding(h, width, np.minimum, np.iinfo(np.uint64).max)
    edge = np.zeros(width - 1, np.uint64)
    return np.flatnonzero(_sliding(np.concatenate([edge, least, edge]), width, np.maximum, 0) == h)


def common(a: bytes, b: bytes) -> int:
    """Length of the common start of two byte strings."""
    n = min(len(a), len(b))
    if a[:n] == b[:n]:
        return n
    differ = int.from_bytes(a[:n], "little") ^ int.from_bytes(b[:n], "little")
    return ((differ & -differ).bit_length() - 1) // 8


def blind_trie_order(strings: list[bytes], group: list[int]) -> list[int]:
    """Sort strings by a trie that keeps only the places where they part."""
    equal: dict[bytes, list[int]] = {}
    for i in group:
        equal.setdefault(strings[i], []).append(i)
    first, *others = (same[0] for same in equal.values())
    root: list | int = first
    letter = lambda i, at: strings[i][at] if at < len(strings[i]) else -1
    for i in others:
        node = root
        while isinstance(node, list):  # blindly: skipped letters are not compared
            node = node[1].get(letter(i, node[0])) if letter(i, node[0]) in node[1] else next(iter(node[1].values()))
        depth = common(strings[i], strings[node])
        above, branch, node = None, None, root
        while isinstance(node, list) and node[0] < depth:
            above, branch = node, letter(i, node[0])
            node = node[1][branch]
        if isinstance(node, list) and node[0] == depth:
            node[1][letter(i, depth)] = i
            continue
        other = node
        while isinstance(other, list):
            other = next(iter(other[1].values()))
        made = [depth, {letter(other, depth): node, letter(i, depth): i}]
        if above is None:
            root = made
        else:
            above[1][branch] = made
    out, stack = [], [root]
    while stack:
        node = stack.pop()
        if isinstance(node, list):
            stack += [node[1][k] for k in sorted(node[1], reverse=True)]
        else:
            out += equal[strings[node]]
    return out


def deep_shallow_order(strings: list[bytes]) -> list[int]:
    """Numbers of the strings in ascending order."""
    out, stack = [], [(list(range(len(strings))), 0)]
    while stack:
        group, depth = stack.pop()
        if len(group) < 2:
            out += group
        elif depth >= SHALLOW:
            out += blind_trie_order(strings, group)
        else:
            keys = {i: strings[i][depth : depth + 8] for i in group}
            pivot = keys[group[len(group) // 2]]
            less, same, more = [], [], []
            for i in group:
                (same if keys[i] == pivot else less if keys[i] < pivot else more).append(i)
            stack += [(more, depth), (same, depth + 8 if len(pivot) == 8 else SHALLOW), (less, depth)]
    return out


def matches(before: list[bytes], behind: list[bytes], length: int) -> list[list[tuple[int, int]]]:
    """For each place, the spans around it that some other place shares, if length bytes or longer.

    behind holds the bytes from each place on, before those in front of it,
    nearest first. Spans are relative to the place.
    """
    order = deep_shallow_order(behind)
    by_front = deep_shallow_order(before)
    rank = {i: r for r, i in enumerate(by_front)}
    found: list[list[tuple[int, int]]] = [[] for _ in behind]

    def join(one: list[int], other: list[int], depth: int) -> list[int]:
        """Two runs as one, by what stands in front; all members share depth bytes behind."""
        few, many = sorted((one, other), key=len)
        for r in few:
            at = bisect(many, r)
            # The best match in front is a neighbour in sorted order.
            for near in many[max(0, at - 1) : at + 1]:
                a, b = by_front[r], by_front[near]
                back = common(before[a], before[b])
                if back + depth >= length:
                    found[a].append((-back, depth))
                    found[b].append((-back, depth))
            many.insert(at, r)
        return many

    # Runs that wait for members which share fewer bytes, with what they share with the next run.
    waiting: list[tuple[int, list[int]]] = []
    run = [rank[i] for i in order[:1]]
    for a, b in zip(order, order[1:]):
        depth = common(behind[a], behind[b])
        while waiting and waiting[-1][0] >= depth:
            shared, earlier = waiting.pop()
            run = join(earlier, run, shared)
        waiting.append((depth, run))
        run = [rank[b]]
    while waiting:
        shared, earlier = waiting.pop()
        run = join(earlier, run, shared)
    return found


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Ascending spans without overlap or contact."""
    out: list[list[int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([start, end])
    return [(a, b) for a, b in out]


def _stored(rows: DataFrame, name: str) -> DataFrame:
    """rows, written to the shared folder and read back; takes far less room there than a checkpoint."""
    path = new_work_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def repeated_spans(rows: DataFrame, length: int) -> DataFrame:
    """row and spans (array of start, end) of all bytes in repeated strings; rows without any are missing.

    rows has row (a key that only equal texts may share), data (binary) and
    doc_id. All three go through every join by row, here and in the caller, so
    that Spark shuffles the texts once and reads that shuffle each time.
    """
    margin = length - GRAM
    # A shared string reaches at least this far behind an anchor, or as far in front as the rest of it.
    half = length // 2 + GRAM // 2
    around = lambda data, p: (max(0, p - margin), min(len(data), p + length))

    def name(data: bytes, p: int) -> bytes:
        """A hash of the surroundings of a place, and of where in them it lies."""
        a, b = around(data, p)
        return xxhash.xxh3_128_digest(data[a:b], p - a)

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for row, data in zip(batch["row"], batch["data"]):
                for p in anchors(data, length).tolist():
                    a, b = around(data, p)
                    # The lowest bit of a core tells its side.
                    cores = []
                    if p + half <= len(data):
                        cores.append(xxhash.xxh3_64_intdigest(data[p : p + half]) >> 2 << 1)
                    if p >= length - half:
                        cores.append(xxhash.xxh3_64_intdigest(data[p - length + half : p + GRAM]) >> 2 << 1 | 1)
                    out.append((row, p, name(data, p), cores, p - a, b - p))
            yield pd.DataFrame(out, columns=["row", "place", "whole", "cores", "front", "back"])

    # Surroundings of anchors, by their hash. Equal ones settle each other.
    found = rows.select("row", "data").mapInPandas(find, "row long, place int, whole binary, cores array<long>, front int, back int")
    places = _stored(found, "anchors")
    kinds = _stored(places.groupBy("whole").agg(F.count("*").alias("n"), F.min_by(F.struct("row", "place", "front", "back", "cores"), "row").alias("one")), "surroundings")
    equal = kinds.where("n > 1 and one.front + one.back >= " + str(length)).select("whole", (-F.col("one.front")).alias("start"), F.col("one.back").alias("end"))

    # Different surroundings that share a core: fetch their bytes and compare.
    by_core = kinds.select("one.row", "one.place", F.explode("one.cores").alias("core"))
    several = _stored(by_core.groupBy("core").agg(F.count("*").alias("kinds")).where("kinds > 1"), "cores")
    unsettled = _stored(by_core.join(several, "core"), "unsettled")

    def fetched(places: DataFrame) -> DataFrame:
        """The texts with the places whose surroundings are asked of each."""
        wanted = places.groupBy("row").agg(F.collect_list(F.struct("place", "core")).alias("wanted"))
        return rows.join(wanted, "row").select("doc_id", "row", "data", "wanted")

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for data, asked in zip(batch["data"], batch["wanted"]):
                out = []
                for w in asked:
                    a, b = around(data, w["place"])
                    out.append((w["core"], name(data, w["place"]), data[a : w["place"]][::-1], data[w["place"] : b]))
                yield pd.DataFrame(out, columns=["core", "whole", "before", "behind"])

    def sort(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[tuple] = []

        def settle() -> list[tuple]:
            spans = matches([h[2] for h in held], [h[3] for h in held], length)
            return [(h[1], min(s)[0], max(b for _, b in s)) for h, s in zip(held, spans) if s]

        for batch in batches:
            out = []
            for member in zip(batch["core"], batch["whole"], batch["before"], batch["behind"]):
                if held and held[0][0] != member[0]:
                    out += settle()
                    held = []
                if not held or held[-1][1] != member[1]:
                    held.append(member)
            yield pd.DataFrame(out, columns=["whole", "start", "end"])
        if held:
            yield pd.DataFrame(settle(), columns=["whole", "start", "end"])

    surroundings = fetched(unsettled.where(F.col("kinds") <= MOST_SORTED)).mapInPandas(fetch, "core long, whole binary, before binary, behind binary")
    compared = surroundings.repartition("core").sortWithinPartitions("core", "whole").mapInPandas(sort, "whole binary, start int, end int")

    def strings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for data, asked in zip(batch["data"], batch["wanted"]):
                for w in asked:
                    # Each side tests the strings that hold its core.
                    a, b = around(data, w["place"])
                    fronts = range(length - half + 1, margin + 1) if w["core"] & 1 else range(length - half + 1)
                    starts = [w["place"] - f for f in fronts if a <= w["place"] - f <= b - length]
                    hashes = [xxhash.xxh3_128_digest(data[at : at + length], w["place"] - at) for at in starts]
                    yield pd.DataFrame({"string": hashes, "whole": [name(data, w["place"])] * len(starts), "start": [at - w["place"] for at in starts]})

    covered = equal.unionByName(compared)
    crowded = unsettled.where(F.col("kinds") > MOST_SORTED)
    if not crowded.isEmpty():
        # Too many surroundings for one task: look for every string at its distance from the anchor.
        listed = _stored(fetched(crowded).mapInPandas(strings, "string binary, whole binary, start int"), "strings")
        # The counts are combined before the shuffle, so a string that very many surroundings share is no burden for one task.
        repeated = listed.groupBy("string").agg(F.min("whole").alias("least"), F.max("whole").alias("most")).where("least < most")
        covered = covered.unionByName(listed.join(repeated, "string", "left_semi").select("whole", "start", (F.col("start") + length).alias("end")))
    # All spans around an anchor hold it, so together they are one.
    covered = covered.groupBy("whole").agg(F.min("start").alias("start"), F.max("end").alias("end"))
    hits = places.select("row", "place", "whole").join(covered, "whole")
    moved = F.struct((F.col("place") + F.col("start")).alias("start"), (F.col("place") + F.col("end")).alias("end"))
    return hits.groupBy("row").agg(F.collect_set(moved).alias("spans"))


def is_passage(run: bytes) -> bool:
    """Whether a run is more than a phrase: over 50 words, or 400 bytes where words are long or not spaced."""
    return len(run) >= 400 or len(run.split()) > 50


def remove_repeats(docs: DataFrame, length: int = 400, goes: Callable[[bytes], bool] | None = None) -> DataFrame:
    """doc_id, data (the UTF-8 bytes that stay), n_bytes, n_removed and n_spans of every document.

    docs has doc_id and text (null: empty); other columns are not read. A byte
    goes if it lies in a string of length bytes that also starts elsewhere, in
    any document or the same one; strings are judged on the input, so all
    copies of a passage go. Repeated rows are copies of each other. With goes,
    only those runs of such bytes are removed for which it is true.
    """
    shared_dir(docs.sparkSession)
    rows = docs.select("doc_id", F.xxhash64("doc_id", F.coalesce("text", F.lit(""))).alias("row"), F.coalesce("text", F.lit("")).cast("binary").alias("data"))
    spans = repeated_spans(rows, length)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for doc_id, data, found in zip(batch["doc_id"], batch["data"], batch["spans"]):
                gone = merged([(s["start"], s["end"]) for s in found]) if found is not None else []
                if goes:
                    gone = [(a, b) for a, b in gone if goes(data[a:b])]
                edges = [0, *(e for span in gone for e in span), len(data)]
                kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))
                out.append((doc_id, kept, len(data), len(data) - len(kept), len(gone)))
            yield pd.DataFrame(out, columns=["doc_id", "data", "n_bytes", "n_removed", "n_spans"])

    return rows.join(spans, "row", "left").mapInPandas(cut, "doc_id long, data binary, n_bytes long, n_removed long, n_spans long")


def repeat_digests(docs: DataFrame, length: int = 400) -> DataFrame:
    """As remove_repeats, with the SHA-256 of the remaining bytes (kept_sha256) in their place."""
    return remove_repeats(docs, length).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("data", 256).alias("kept_sha256"))


def as_text(data: str) -> Column:
    """Bytes as text, without the parts of characters that a cut left over."""

    @F.pandas_udf("string")
    def decode(values: pd.Series) -> pd.Series:
        return values.map(lambda v: None if v is None else bytes(v).decode("utf-8", "ignore"))

    return decode(F.col(data))
