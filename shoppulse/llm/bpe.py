"""Byte-pair encoding by speculation, and decoding.

The encoder first guesses: it cuts a word greedily into the longest tokens.
Merging in order of rank gives exactly that cut if no merge across the border
of two neighbouring tokens would have come before the merges that built them.
That test needs the two tokens alone, so numpy runs it on all neighbours of
many words at once. Only words that fail it are merged step by step.
"""

from __future__ import annotations

import hashlib
import json
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoppulse.llm.pieces import PieceEncoder, byte_letters, plain_pieces

NEVER = np.iinfo(np.int64).max
#: Longer words are merged one by one, not side by side.
LONG_WORD = 64


class BytePairs:
    """Vocabulary and merges of a byte-level BPE tokenizer with marked word ends."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model = spec["model"]
        self.ids: dict[str, int] = model["vocab"]
        self.end: str = model.get("end_of_word_suffix") or ""
        self.letters = byte_letters()
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        steps = spec["pre_tokenizer"]["pretokenizers"]
        self.words = regex.compile(next(s["pattern"]["Regex"] for s in steps if s["type"] == "Split"))
        n = max([*self.ids.values(), *self.special.values()]) + 1
        self.tokens = [""] * n
        for token, i in [*self.ids.items(), *self.special.items()]:
            self.tokens[i] = token
        # The merge that makes a token: its rank, and the tokens it joins.
        self.rank = np.full(n, -1, np.int64)
        self.left, self.right = np.zeros(n, np.int64), np.zeros(n, np.int64)
        self.merges: dict[tuple[int, int], tuple[int, int]] = {}
        for r, (a, b) in enumerate(model["merges"]):
            x, y, made = self.ids[a], self.ids[b], self.ids[a + b]
            self.merges[x, y] = (r, made)
            if self.rank[made] < 0:
                self.rank[made], self.left[made], self.right[made] = r, x, y
        keys = np.array([x * n + y for x, y in self.merges], np.int64)
        order = np.argsort(keys)
        # A last pair that never merges stands for all that are not listed.
        self.pair_keys = np.append(keys[order], NEVER)
        self.pair_ranks = np.append(np.array([r for r, _ in self.merges.values()], np.int64)[order], NEVER)
        self.pair_made = np.append(np.array([m for _, m in self.merges.values()], np.int64)[order], -1)
        self.letter, self.last_letter = np.zeros(512, np.int64), np.zeros(512, np.int64)
        for letter in self.letters.values():
            self.letter[ord(letter)], self.last_letter[ord(letter)] = self.ids[letter], self.ids[letter + self.end]
        # Only tokens that merging can leave standing are worth a guess.
        self.guesses = {t: i for t, i in self.ids.items() if self.merge(t.removesuffix(self.end) if self.end else t, t.endswith(self.end)) == [i]}
        # The length of the longest token with the same first three letters.
        self.reach: dict[str, int] = {}
        for t in self.guesses:
            body = t.removesuffix(self.end) if self.end else t
            self.reach[body[:3]] = max(self.reach.get(body[:3], 0), len(body))

    def merge(self, word: str, ends: bool = True) -> list[int]:
        """Ids of a word by merging step by step, lowest rank first."""
        symbols = [*word[:-1], word[-1] + self.end] if ends and word else list(word)
        if any(s not in self.ids for s in symbols):
            return []
        ids = [self.ids[s] for s in symbols]
        while len(ids) > 1:
            (rank, made), pair = min((self.merges.get(pair, (NEVER, -1)), pair) for pair in set(zip(ids, ids[1:])))
            if rank == NEVER:
                break
            merged, at = [], 0
            while at < len(ids):
                joins = ids[at] == pair[0] and at + 1 < len(ids) and ids[at + 1] == pair[1]
                merged.append(made if joins else ids[at])
                at += 1 + joins
            ids = merged
        return ids

    def _across(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Place among the pairs of the merge that joins x and y, or the place behind the last."""
        key = x * len(self.tokens) + y
        place = np.searchsorted(self.pair_keys, key)
        return np.where(self.pair_keys[place] == key, place, len(self.pair_keys) - 1)

    def merge_many(self, words: list[str]) -> list[list[int]]:
        """As merge, for many words of similar length side by side: every round makes one merge in each."""
        n, width = len(words), max(map(len, words))
        lengths = np.fromiter(map(len, words), np.int64, n)
        letters = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        rows, columns = np.repeat(np.arange(n), lengths), np.arange(len(letters)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        # Two columns of no token close every row, so that its ends need no care.
        ids = np.full((n, width + 2), -1, np.int64)
        ids[rows, columns] = np.where(columns == lengths[rows] - 1, self.last_letter[letters], self.letter[letters])
        after, before = np.tile(np.arange(1, width + 3), (n, 1)), np.tile(np.arange(-1, width + 1), (n, 1))
        merge = self._across(ids[:, :-1], ids[:, 1:])
        ranks = self.pair_ranks[merge]
        going = np.arange(n)
        while True:
            at = ranks[going].argmin(axis=1)
            some = ranks[going, at] < NEVER
            going, at = going[some], at[some]
            if not len(going):
                break
            gone = after[going, at]
            behind = after[going, gone]
            ids[going, at] = self.pair_made[merge[going, at]]
            ids[going, gone] = -1
            after[going, at], before[going, behind] = behind, at
            ranks[going, gone] = NEVER
            for left, right in ((at, behind), (before[going, at], at)):
                inside = left >= 0
                r, left, right = going[inside], left[inside], right[inside]
                merge[r, left] = self._across(ids[r, left], ids[r, right])
                ranks[r, left] = self.pair_ranks[merge[r, left]]
        kept = ids >= 0
        return [x.tolist() for x in np.split(ids[kept], np.cumsum(kept.sum(axis=1))[:-1])]

    def guess(self, word: str) -> list[int]:
        """Ids of the longest tokens from left to right; empty if some part has none."""
        get, reach, end, n, at, out = self.guesses.get, self.reach.get, self.end, len(word), 0, []
        while at < n:
            stop = at + reach(word[at : at + 3], 2)
            token = get(word[at:] + end) if stop >= n else None
            if token is None:
                stop = min(n - 1, stop)
                while (token := get(word[at:stop])) is None:
                    stop -= 1
                    if stop <= at:
                        return []
            else:
                stop = n
            out.append(token)
            at = stop
        return out

    def compatible(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether merging leaves tokens a and b side by side, for many pairs at once.

        Goes back in time from the finished tokens: undo the later of the
        merges that built what touches the border, and see each time whether
        the two parts at the border would have been merged first.
        """
        fine = np.ones(len(a), bool)
        at, x, y = np.arange(len(a)), a.astype(np.int64), b.astype(np.int64)
        next_x, next_y = np.full(len(a), NEVER), np.full(len(a), NEVER)
        while len(at):
            across = self.pair_ranks[self._across(x, y)]
            # Of equal merges the leftmost comes first.
            crossed = (across < next_x) & (across <= next_y) & (across < NEVER)
            fine[at[crossed]] = False
            rank_x, rank_y = self.rank[x], self.rank[y]
            undo_x = rank_x > rank_y
            next_x, next_y = np.where(undo_x, rank_x, next_x), np.where(undo_x, next_y, rank_y)
            going = ~crossed & (np.maximum(rank_x, rank_y) >= 0)
            x, y = np.where(undo_x, self.right[x], x), np.where(undo_x, y, self.left[y])
            at, x, y, next_x, next_y = at[going], x[going], y[going], next_x[going], next_y[going]
        return fine

    def encode_words(self, words: list[str]) -> list[list[int]]:
        """Ids of words written in byte letters."""
        found = [self.guess(w) for w in words]
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        flat = np.fromiter((i for ids in found for i in ids), np.int64, int(lengths.sum()))
        owner = np.repeat(np.arange(len(found)), lengths)
        inner = np.flatnonzero(owner[1:] == owner[:-1])
        failed = np.unique(owner[inner[~self.compatible(flat[inner], flat[inner + 1])]])
        again = sorted([*failed.tolist(), *np.flatnonzero(lengths == 0).tolist()], key=lambda i: len(words[i]))
        for at in range(0, len(again), 4096):
            some = again[at : at + 4096]
            if len(words[some[-1]]) > LONG_WORD:
                merged = map(self.merge, map(words.__getitem__, some))
            else:
                merged = self.merge_many([words[i] for i in some])
            for i, ids in zip(some, merged):
                found[i] = ids
        return found

    def split(self, piece: str) -> list[str | int]:
        """Words of a piece of text in byte letters, and ids of special tokens."""
        if piece.isalpha() and (piece.isascii() or max(piece) < "Ā"):
            return [piece.lower().encode().decode("latin-1").translate(self.letters)]
        out: list[str | int] = []
        for part in self.special_pattern.split(piece) if self.special_pattern else [piece]:
            if part in self.special:
                out.append(self.special[part])
                continue
            # A capital sigma becomes the plain small one, at the end of a word too.
            plain = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
            out += [w.encode().decode("latin-1").translate(self.letters) for w in self.words.findall(plain)]
        return out

    def encode_pieces(self, pieces: list[str]) -> list[list[int]]:
        parts = [self.split(p) for p in pieces]
        words = list(dict.fromkeys(w for p in parts for w in p if isinstance(w, str)))
        ids = dict(zip(words, self.encode_words(words)))
        return [ids[p[0]] if len(p) == 1 and isinstance(p[0], str) else [i for w in p for i in (ids[w] if isinstance(w, str) else [w])] for p in parts]

    def decode(self, ids: np.ndarray) -> str:
        """Tokens as the vocabulary writes them, joined by spaces: the file names no decoder."""
        return " ".join(map(self.tokens.__getitem__, ids.tolist()))


@lru_cache(maxsize=1)
def _encoder(path: str) -> tuple[BytePairs, PieceEncoder]:
    pairs = BytePairs(path)
    return pairs, PieceEncoder(plain_pieces, pairs.encode_pieces)


def encode_documents(docs: DataFrame, tokenizer: str) -> DataFrame:
    """doc_id and the token ids of its whole text as little-endian 32-bit integers (null text: none)."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        _, encoder = _encoder(tokenizer)
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "ids": [i.astype("<u4").tobytes() for i in encoder.texts(batch["text"].tolist())]})

    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInPandas(run, "doc_id long, ids binary")


def decode_documents(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """doc_id and the text its ids stand for."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pairs, _ = _encoder(tokenizer)
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "text": [pairs.decode(np.frombuffer(i, "<u4")) for i in batch["ids"]]})

    return encoded.select("doc_id", "ids").mapInPandas(run, "doc_id long, text string")


def token_digests(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Per document: doc_id, n_tokens, and the SHA-256 of its ids and of the decoded text.

    docs has doc_id and text (null: empty); other columns are not read, and
    repeated rows give a row each. Encodes and decodes in one pass, so that
    neither ids nor texts leave the task.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pairs, encoder = _encoder(tokenizer)
        for batch in batches:
            rows = [
                (doc_id, len(ids), hashlib.sha256(ids.astype("<u4")).hexdigest(), hashlib.sha256(pairs.decode(ids).encode()).hexdigest())
                for doc_id, ids in zip(batch["doc_id"], encoder.texts(batch["text"].tolist()))
            ]
            yield pd.DataFrame(rows, columns=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInPandas(
        run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    )
