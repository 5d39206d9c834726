"""Groups of words that are spelling variants of each other.

Two words are near if one inserted, deleted or replaced letter turns one into
the other. Every word is cut into windows, and words that agree outside a
window form a block. In a block, tiles of words are compared with each other
as matrices of letters: words are near if their common prefix and their common
suffix together are at most one letter short of the longer word.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LETTERS = bytes(b for b in range(256) if chr(b) in "abcdefghijklmnopqrstuvwxyz" or b >= 0xC0)
#: Latin-1 bytes with A-Z in lower case, and a space for all but letters.
_CLEAN = bytes(b if b in LETTERS else b + 32 if 0x41 <= b <= 0x5A else 0x20 for b in range(256))

SHORTEST = 6
LEAST = 5
#: A form is at least this many times as frequent as its variants.
FACTOR = 5
#: Letters in a window. Longer words have at most MOST_WINDOWS wider ones.
WINDOW, MOST_WINDOWS = 3, 8
TILE = 64
#: Distinct words counted before they are handed on.
COUNTED = 500_000
#: Letters compared at a time.
COMPARED = 8_000_000


def dropped_letter(word: bytes, start: int, every: int) -> int:
    """Place of the letter that a run of a document loses, or -1. start is the checksum of '<doc_id>:'."""
    h = crc32(word if word.isascii() else word.decode("latin-1").encode(), start)
    return -1 if h % every else h % len(word)


def count_words(docs: DataFrame, drop_every: int | None = None) -> DataFrame:
    """word and n: runs of letters (A-Z, a-z and U+00C0 to U+00FF) of at least six letters, with A-Z in lower case.

    With drop_every, one letter is dropped from about every drop_every-th
    distinct run of a document, chosen by a checksum of doc_id (null: empty)
    and run, to make up misspellings.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter = Counter()

        def counted() -> pd.DataFrame:
            return pd.DataFrame({"word": [w.decode("latin-1") for w in counts], "n": np.fromiter(counts.values(), np.int64, len(counts))})

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                words = [w for w in text.encode("latin-1", "replace").translate(_CLEAN).split() if len(w) >= SHORTEST]
                counts.update(words)
                if drop_every:
                    start = crc32(f"{doc_id}:".encode())
                    for w in set(words):
                        at = dropped_letter(w, start, drop_every)
                        if at >= 0:
                            n = words.count(w)
                            counts[w] -= n
                            counts[w[:at] + w[at + 1 :]] += n
                if len(counts) >= COUNTED:
                    yield counted()
                    counts.clear()
        if counts:
            yield counted()

    texts = docs.where(F.col("text").isNotNull()).select(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("doc_id"), "text")
    found = texts.mapInPandas(run, "word string, n long").where(F.char_length("word") >= SHORTEST)
    return found.groupBy("word").agg(F.sum("n").alias("n"))


def _width(length):
    """Letters in each window of words of a length."""
    return F.greatest(F.lit(WINDOW), F.ceil(length / MOST_WINDOWS)).cast("int")


def _blocks(words: DataFrame) -> DataFrame:
    """A row for every block of every word: shorter, the length of the shorter words in it; at, where its window starts; rest, the letters outside.

    A word stands in the blocks of words as long as itself, and in those of
    words that are one letter shorter.
    """
    length = F.char_length("word")
    sized = words.select("word", "n", F.explode(F.array(length, length - 1)).alias("shorter")).where(F.col("shorter") >= SHORTEST)
    starts = F.sequence(F.lit(0), F.col("shorter") - 1, _width(F.col("shorter")))
    placed = sized.select("*", F.explode(starts).alias("at"))
    behind = F.greatest(F.lit(0), F.col("shorter") - F.col("at") - _width(F.col("shorter")))
    rest = F.xxhash64(F.expr("substring(word, 1, at)"), F.substring("word", length - behind + 1, behind))
    return placed.select("word", "n", "shorter", "at", rest.alias("rest"))


def tile_pairs(block: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places i < j of all rows in the same block, tile by tile. The rows of a block are neighbours."""
    tiles = -(-len(block) // TILE)
    padded = np.full(tiles * TILE, -1, np.int64)
    padded[: len(block)] = block
    grid = padded.reshape(tiles, TILE)
    upper = np.triu(np.ones((TILE, TILE), bool), 1)
    for apart in range(tiles):
        # Tiles this far apart have rows in common blocks only where one block fills all between them.
        left = np.flatnonzero(grid[: tiles - apart, -1] == grid[apart:, 0]) if apart else np.arange(tiles)
        if apart and not len(left):
            return
        for some in np.array_split(left, -(-len(left) // TILE)):
            same = (grid[some][:, :, None] == grid[some + apart][:, None, :]) & (grid[some] >= 0)[:, :, None]
            if not apart:
                same &= upper
            tile, a, b = np.nonzero(same)
            yield some[tile] * TILE + a, (some[tile] + apart) * TILE + b


def _letters(words: list[bytes], width: int) -> np.ndarray:
    return np.array(words, f"S{width}").view(np.uint8).reshape(len(words), width)


def common_ends(words: list[bytes], i: np.ndarray, j: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lengths of the common prefix and of the common suffix of different words i and j, for many pairs at once."""
    used, place = np.unique(np.concatenate([i, j]), return_inverse=True)
    some = [words[k] for k in used.tolist()]
    width = max(map(len, some)) + 1
    a, b = np.split(place, 2)
    ends = []
    for side in (some, [w[::-1] for w in some]):
        # Padding differs from every letter, so that the end of the shorter word counts as a difference.
        matrix = _letters(side, width)
        ends.append((matrix[a] != matrix[b]).argmax(axis=1))
    return ends[0], ends[1]


def _near(rows: pd.DataFrame, block: np.ndarray) -> Iterator[pd.DataFrame]:
    """word, other and other_n for every near pair in the given whole blocks, in both directions."""
    words = [w.encode("latin-1") for w in rows["word"]]
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    shorter, at = rows["shorter"].to_numpy(), rows["at"].to_numpy()
    width = np.maximum(WINDOW, -(-shorter // MOST_WINDOWS))
    name, n = rows["word"].to_numpy(object), rows["n"].to_numpy()
    for i, j in tile_pairs(block):
        # Pairs of two longer words belong to the blocks of their own length.
        right = np.minimum(lengths[i], lengths[j]) == shorter[i]
        i, j = i[right], j[right]
        if not len(i):
            continue
        step = max(1, COMPARED // int(max(lengths[i].max(), lengths[j].max())))
        for first in range(0, len(i), step):
            a, b = i[first : first + step], j[first : first + step]
            prefix, suffix = common_ends(words, a, b)
            # A pair can meet in two blocks. It counts in the one whose window holds the first difference.
            here = np.minimum(prefix, shorter[a] - 1) // width[a] * width[a] == at[a]
            near = here & (prefix + suffix >= np.maximum(lengths[a], lengths[b]) - 1)
            a, b = np.concatenate([a[near], b[near]]), np.concatenate([b[near], a[near]])
            yield pd.DataFrame({"word": name[a], "other": name[b], "other_n": n[b]})


def near_words(words: DataFrame) -> DataFrame:
    """word, other and other_n for every two near words, in both directions. words has distinct word, and n.

    Tasks get whole blocks. Words of a block differ in one window of a few
    letters only, which bounds its size whatever the size of the corpus.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        for batch in batches:
            if not len(batch):
                continue
            key = ["shorter", "at", "rest"]
            new = np.flatnonzero((batch[key].to_numpy()[1:] != batch[key].to_numpy()[:-1]).any(axis=1)) + 1
            first = 0
            if held and (held[-1][key].iloc[-1].to_numpy() == batch[key].iloc[0].to_numpy()).all():
                if not len(new):
                    held.append(batch)
                    continue
                first = new[0]
            # What is held ends here; the last block of this batch may go on.
            last = new[-1] if len(new) else 0
            held.append(batch.iloc[:first] if first else batch.iloc[:0])
            for rows in (pd.concat(held), batch.iloc[first:last]):
                if len(rows) > 1:
                    keys = rows[key].to_numpy()
                    yield from _near(rows, np.concatenate([[0], np.cumsum((keys[1:] != keys[:-1]).any(axis=1))]))
            held = [batch.iloc[last:]]
        if held:
            rows = pd.concat(held)
            yield from _near(rows, np.zeros(len(rows), np.int64))

    key = ["shorter", "at", "rest"]
    return _blocks(words).repartition(*key).sortWithinPartitions(*key).mapInPandas(run, "word string, other string, other_n long")


def _follow(forms: DataFrame, longest: int) -> DataFrame:
    """word and root, the end of the chain of forms that starts at the word; chains have at most longest steps."""
    roots = forms.select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(longest)) if longest > 1 else 0):
        # Every round doubles the steps taken.
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = roots.join(ahead, "root", "left").select("word", F.coalesce("further", "root").alias("root")).checkpoint()
    return roots


def spelling_variants(docs: DataFrame, drop_every: int | None = None) -> DataFrame:
    """Words that occur at least five times, each with the form of which it seems to be a variant.

    docs has doc_id and text (null: no words); other columns are not read, and
    repeated rows count again. Returns word, form (the most frequent near word
    if it is at least five times as frequent, ties to the smallest; else
    null), root (the end of the chain of forms, the word itself if it has no
    form), n, n_near (how many words are near) and form_n. Without words the
    result is empty. See count_words for drop_every.
    """
    words = count_words(docs, drop_every).where(F.col("n") >= LEAST).checkpoint()
    best = F.min(F.struct((-F.col("other_n")).alias("n"), "other")).alias("best")
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best)
    close = -F.col("best.n") >= FACTOR * F.col("n")
    judged = words.join(near, "word", "left").select(
        "word", F.when(close, F.col("best.other")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(close, -F.col("best.n")).alias("form_n"),
    ).checkpoint()
    # Every form is so much more frequent than its variant that chains are short.
    most = words.agg(F.max("n")).first()[0] or LEAST
    roots = _follow(judged.where(F.col("form").isNotNull()), int(math.log(most / LEAST, FACTOR)) + 1)
    return judged.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
