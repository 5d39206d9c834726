"""Byte-level BPE by replaying the merges over a whole vocabulary of words.

Texts are cut into words, and each distinct word is encoded once. All new
words lie side by side in one array of tokens. An index leads from a token
pair to every place where it stands, and the merges are applied in order of
rank: one step makes all merges of one rank in all words, and then looks up
only the pairs beside the merged places.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush
from itertools import islice

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoppulse.llm.pieces import Numbers, line_pieces, piece_text, runs

NEVER = np.iinfo(np.int32).max
#: Ranks indexed at a time.
WINDOW = 512
#: Distinct pieces that a worker remembers before it starts afresh: about 200 MB.
KEPT_PIECES = 1_000_000
#: Characters of text handled together.
GROUP_CHARS = 16_000_000

# Letters and numbers of Unicode versions after 16.0, which count as neither here.
LATER = (
    r"\u0558\u058b-\u058c\u088f\u0c5c\u0cdc\u208f\u209d-\u209f\ua7ce-\ua7cf\ua7d2\ua7d4\ua7dd-\ua7f1\uab6c-\uab6d"
    r"\U000107bb-\U000107bf\U00010940-\U00010959\U00010ec5-\U00010ec7\U00010ed9-\U00010eee\U00011b0a\U00011db0-\U00011df1"
    r"\U0001246f\U00012475-\U0001247f\U00012550-\U00012686\U00016ea0-\U00016ed3\U00016ff2-\U00016ff6"
    r"\U000187f8-\U000187ff\U00018cd6-\U00018cda\U00018d09-\U00018df2\U00018e00-\U000191d2"
    r"\U0001b123-\U0001b128\U0001b168\U0001d6a6\U0001df1f-\U0001df24\U0001df2b-\U0001dfff\U0001e6c0-\U0001e6ff"
    r"\U0002b73a-\U0002b73f\U0002b81e\U0002cea2-\U0002cead\U000323b0-\U00033479\U0003d000-\U0003fc3f"
)
_LETTER, _NUMBER = rf"[\p{{L}}--[{LATER}]]", rf"[\p{{N}}--[{LATER}]]"
#: Where the vocabulary's tokenizer cuts a text; every match is encoded by itself.
WORDS = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?{_LETTER}+| ?{_NUMBER}+| ?(?:(?!{_LETTER}|{_NUMBER})\S)+|\s+(?!\S)|\s+", regex.V1
)
#: The same for texts of ASCII characters alone.
PLAIN_WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-z]+| ?[0-9]+| ?[^\sA-Za-z0-9]+|\s+(?!\S)|\s+", regex.ASCII)


#: Marks that often stand behind a word and are a word of their own.
MARKS = tuple(",.;:!?")


class MergeRanks:
    """Tokens by rank, and the rank at which two neighbouring tokens merge."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.n = max(ranks.values()) + 1
        self.tokens = [b""] * self.n
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.byte = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        # The border between words has id n, so pairs are numbered by n + 1 ids.
        pairs = {
            ranks[t[:at]] * (self.n + 1) + ranks[t[at:]]: rank
            for t, rank in ranks.items()
            for at in range(1, len(t))
            if t[:at] in ranks and t[at:] in ranks
        }
        # A last pair that no tokens form stands for all that never merge.
        self.pairs = np.array(sorted(pairs) + [np.iinfo(np.int64).max], np.int64)
        self.pair_ranks = np.array([pairs[p] for p in self.pairs[:-1].tolist()] + [NEVER], np.int32)

    @classmethod
    def read(cls, path: str) -> MergeRanks:
        """From a file with a token in base64 and its rank on every line."""
        with open(path, "rb") as f:
            return cls({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f) if token})

    def between(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank at which each left token merges with the right one beside it."""
        key = left.astype(np.int64) * (self.n + 1) + right
        place = np.searchsorted(self.pairs, key)
        return np.where(self.pairs[place] == key, self.pair_ranks[place], NEVER)

    def merge(self, word: bytes) -> list[int]:
        """Ids of one word by merging the leftmost pair of lowest rank, again and again."""
        parts = [bytes([b]) for b in word]
        while len(parts) > 1:
            rank, at = min((self.ranks.get(a + b, NEVER), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == NEVER:
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return [self.ranks[p] for p in parts]

    def replay(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words one behind the other, and the number of ids of each."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        # A border stands before, between and behind the words. It merges with nothing.
        border = np.concatenate([[0], np.cumsum(lengths + 1)])
        ids = self.byte[np.frombuffer(b"\0" + b"\0".join(words) + b"\0", np.uint8)]
        ids[border] = self.n
        places = np.arange(len(ids), dtype=np.int32)
        after, before = places + 1, places - 1
        rank = np.full(len(ids), NEVER, np.int32)
        rank[:-1] = self.between(ids[:-1], ids[1:])
        rank[border] = NEVER
        rank[border[1:] - 1] = NEVER
        doubtful = []
        for low in range(0, self.n, WINDOW):
            high = min(low + WINDOW, self.n)
            found = np.flatnonzero(rank < high)
            if not len(found):
                continue
            found = found[np.argsort(rank[found], kind="stable")]
            starts = np.flatnonzero(np.diff(rank[found], prepend=-1))
            index = dict(zip(rank[found[starts]].tolist(), np.split(found, starts[1:])))
            late: dict[int, list[int]] = {}
            queue = sorted(index)
            while queue:
                now = heappop(queue)
                at = index.pop(now, places[:0])
                if now in late:
                    at = np.unique(np.concatenate([at, late.pop(now)]))
                at = at[rank[at] == now]
                if not len(at):
                    continue
                chained = after[at[:-1]] == at[1:]
                if chained.any():
                    # Of merges that want the same token, the leftmost comes first: every other one of a chain.
                    nth = np.arange(len(at))
                    first = np.maximum.accumulate(np.where(np.concatenate([[True], ~chained]), nth, 0))
                    at = at[(nth - first) % 2 == 0]
                gone = after[at]
                behind = after[gone]
                beside = np.flatnonzero(behind[:-1] == at[1:])
                if len(beside):
                    # The first of two neighbouring merges may make a pair that comes before the second.
                    between = self.between(np.full(len(beside), now), ids[behind[beside]])
                    doubtful += at[beside[between < now]].tolist()
                ids[at], ids[gone], rank[gone] = now, -1, NEVER
                after[at], before[behind] = behind, at
                touched = np.concatenate([at, before[at]])
                new = self.between(ids[touched], ids[after[touched]])
                rank[touched] = new
                soon = np.flatnonzero(new < high)
                for r, place in zip(new[soon].tolist(), touched[soon].tolist()):
                    if r <= now:
                        # This pair should have come before others of the same step.
                        doubtful.append(place)
                        rank[place] = NEVER
                    else:
                        if r not in late and r not in index:
                            heappush(queue, r)
                        late.setdefault(r, []).append(place)
        ids[border] = -1
        counts = np.add.reduceat(ids >= 0, border[:-1], dtype=np.int64) if words else lengths
        flat = ids[ids >= 0]
        if doubtful:
            parts = np.split(flat, np.cumsum(counts)[:-1])
            for i in np.unique(np.searchsorted(border, doubtful, side="right") - 1).tolist():
                parts[i] = np.array(self.merge(words[i]), np.int32)
            flat, counts = np.concatenate(parts), np.fromiter(map(len, parts), np.int64, len(parts))
        return flat, counts


class VocabularyEncoder:
    """Encodes texts through the distinct pieces that it has seen so far."""

    def __init__(self, ranks: MergeRanks, kept: int = KEPT_PIECES):
        self.ranks, self.kept = ranks, kept
        self._forget()

    def _forget(self) -> None:
        self.numbers = Numbers()
        self.flat = np.empty(0, np.int32)
        self.start = self.length = np.empty(0, np.int64)

    def _learn(self) -> None:
        """Ids of the pieces numbered since the last time."""
        words = Numbers()
        number, counts = [], []
        for piece in islice(self.numbers, len(self.start), None):
            text = piece_text(piece)
            word = text[1:-1] if text[-1:] in MARKS else text[1:]
            if text[:1] == " " and word.isalpha():
                found = (text,) if len(word) == len(text) - 1 else (text[:-1], text[-1])
            else:
                found = (PLAIN_WORDS if text.isascii() else WORDS).findall(text)
            number += map(words.__getitem__, found)
            counts.append(len(found))
        if not counts:
            return
        encoded = [w.encode() for w in words]
        # A word that is a token is not merged at all.
        whole = np.array([self.ranks.ranks.get(w, -1) for w in encoded], np.int32)
        ids, merged = self.ranks.replay([encoded[i] for i in np.flatnonzero(whole < 0).tolist()])
        length = np.ones(len(words), np.int64)
        length[whole < 0] = merged
        start = np.cumsum(length) - length
        flat = np.empty(length.sum(), np.int32)
        flat[start[whole >= 0]] = whole[whole >= 0]
        flat[runs(start[whole < 0], merged)] = ids

        number, counts = np.array(number, np.int64), np.array(counts, np.int64)
        ends = np.concatenate([[0], np.cumsum(length[number])])[np.concatenate([[0], np.cumsum(counts)])]
        self.start = np.concatenate([self.start, ends[:-1] + len(self.flat)])
        self.length = np.concatenate([self.length, np.diff(ends)])
        self.flat = np.concatenate([self.flat, flat[runs(start[number], length[number])]])

    def _group(self, texts: list[str]) -> Iterator[np.ndarray]:
        if len(self.numbers) > self.kept:
            self._forget()
        numbers = [np.fromiter(map(self.numbers.__getitem__, line_pieces(t)), np.int32) for t in texts]
        self._learn()
        for n in numbers:
            yield self.flat[runs(self.start[n], self.length[n])]

    def texts(self, texts: list[str]) -> Iterator[np.ndarray]:
        """Ids of each text."""
        group: list[str] = []
        size = 0
        for text in texts:
            group.append(text)
            size += len(text)
            if size >= GROUP_CHARS:
                yield from self._group(group)
                group, size = [], 0
        if group:
            yield from self._group(group)

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.ranks.tokens.__getitem__, ids.tolist()))


@lru_cache(maxsize=1)
def _encoder(path: str) -> VocabularyEncoder:
    return VocabularyEncoder(MergeRanks.read(path))


def encode_documents(docs: DataFrame, ranks: str) -> DataFrame:
    """doc_id and ids, the token ids of the whole text (null text: none). ranks is a file of tokens and ranks."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "ids": list(_encoder(ranks).texts(batch["text"].tolist()))})

    return _texts(docs).mapInPandas(run, "doc_id string, ids array<int>").withColumn("doc_id", F.col("doc_id").cast("long"))


def decode_documents(encoded: DataFrame, ranks: str) -> DataFrame:
    """doc_id and data, the bytes that its ids stand for."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "data": [_encoder(ranks).decode(ids) for ids in batch["ids"]]})

    rows = encoded.select(F.col("doc_id").cast("string").alias("doc_id"), "ids")
    return rows.mapInPandas(run, "doc_id string, data binary").withColumn("doc_id", F.col("doc_id").cast("long"))


def token_digests(docs: DataFrame, ranks: str) -> DataFrame:
    """Per document: doc_id, n_tokens, and the SHA-256 of its ids in decimal, joined by commas, and of the decoded bytes.

    docs has doc_id and text; other columns are not read. A null text is
    empty and has no tokens. Null ids stay null, and repeated rows give a row
    each. Encodes and decodes in one pass, so that neither ids nor texts leave
    the task.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = _encoder(ranks)
        decimal = list(map(str, range(encoder.ranks.n)))
        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch["doc_id"], encoder.texts(batch["text"].tolist())):
                listed = ",".join(map(decimal.__getitem__, ids.tolist()))
                rows.append((doc_id, len(ids), hashlib.sha256(listed.encode()).hexdigest(), hashlib.sha256(encoder.decode(ids)).hexdigest()))
            yield pd.DataFrame(rows, columns=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    found = _texts(docs).mapInPandas(run, "doc_id string, n_tokens long, ids_sha256 string, decoded_sha256 string")
    return found.withColumn("doc_id", F.col("doc_id").cast("long"))


def _texts(docs: DataFrame) -> DataFrame:
    # Ids travel as text, because pandas turns whole numbers beside a null into floats.
    return docs.select(F.col("doc_id").cast("string").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
