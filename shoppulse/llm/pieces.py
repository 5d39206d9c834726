"""Token ids of whole texts, encoding each distinct piece of text once.

Words repeat far more often than texts do. A text is cut where the tokenizer
always starts a new word, each distinct piece is encoded in bulk, and the ids
of a text are gathered from its pieces with numpy. The result equals encoding
the text as a whole.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain, islice

import numpy as np

#: Distinct pieces a worker remembers before it starts afresh: about 150 MB.
KEPT_PIECES = 700_000
#: Characters of text handled together.
GROUP_CHARS = 4_000_000
#: Pieces encoded at once.
LEARNED = 20_000
#: Marks that form a word of their own behind letters, alone or several together.
MARKS = ",.;:!?#$%&*|"

def plain_pieces(text: str) -> list:
    """Pieces for tokenizers that drop white space: cut at every space and line end."""
    return text.replace("\n", " ").split(" ")


_RARE_SPACE = re.compile(r"[^\S\n ]")
# Four control characters are white space for Python, but not for tokenizers.
_LAST_SPACE = re.compile(r"(?=[^\S\x1c-\x1f][\S\x1c-\x1f])")


def line_pieces(text: str) -> list:
    """Pieces for tokenizers that keep a white space character with the word behind it.

    Cuts in front of every white space character that a word follows. See
    piece_text for what a piece stands for.
    """
    # Line ends take the place of the space that split removes.
    runs = ("  ", " \n", "\n\n\n", "\n\n ")
    if not any(r in text for r in runs) and not text.endswith(("\n\n", "\n ")) and not _RARE_SPACE.search(text):
        parts = text.replace("\n", " \n").split(" ")
        parts[0] = (parts[0],)
        return parts
    return [p[1:] if p[:1] == " " and p[1:2] != "\n" else (p,) for p in _LAST_SPACE.split(text)]


def piece_text(piece) -> str:
    """The text of a piece: tuples and pieces with a leading line end as they are, others with one space before them."""
    if piece.__class__ is tuple:
        return piece[0]
    return piece if piece[:1] == "\n" else " " + piece


def runs(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The places start, start + 1, ... of every run, one run behind the other."""
    return np.arange(length.sum()) + np.repeat(start - np.cumsum(length) + length, length)


class Numbers(dict):
    """Numbers keys in the order in which they are first asked for."""

    def __missing__(self, key) -> int:
        self[key] = number = len(self)
        return number


class PieceEncoder:
    """Encodes texts through a memory of the pieces seen so far."""

    def __init__(self, cut: Callable[[str], list], encode: Callable[[list], list], kept: int = KEPT_PIECES):
        self.cut, self.encode, self.kept = cut, encode, kept
        self._forget()

    def _forget(self) -> None:
        self.numbers = Numbers()
        self.flat = np.empty(0, np.uint32)
        self.start = self.length = np.empty(0, np.int64)

    def _learn(self) -> None:
        """Ids of the pieces numbered since the last time."""
        new = islice(self.numbers, len(self.start), None)
        flats, lengths = [self.flat], [self.length]
        while some := list(islice(new, LEARNED)):
            ids = self.encode(some)
            lengths.append(np.fromiter(map(len, ids), np.int64, len(ids)))
            flats.append(np.fromiter(chain.from_iterable(ids), np.uint32, int(lengths[-1].sum())))
        self.flat, self.length = np.concatenate(flats), np.concatenate(lengths)
        self.start = np.cumsum(self.length) - self.length

    def _group(self, texts: list[str]) -> Iterator[np.ndarray]:
        # Long pieces have many ids, so the second limit bounds the bytes kept.
        if len(self.numbers) > self.kept or len(self.flat) > 8 * self.kept:
            self._forget()
        numbers = [np.fromiter(map(self.numbers.__getitem__, self.cut(t)), np.int32) for t in texts]
        self._learn()
        for n in numbers:
            yield self.flat[runs(self.start[n], self.length[n])]

    def texts(self, texts: list[str]) -> Iterator[np.ndarray]:
        """Ids of each text, as unsigned 32-bit integers."""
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


def read_model(path: str) -> dict:
    """The vocabulary and merges of a BPE tokenizer file."""
    with open(path, encoding="utf-8") as f:
        return json.load(f)["model"]


def largest_id(path: str) -> int:
    """The largest id that a tokenizer file can give."""
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    return max([*spec["model"]["vocab"].values(), *(t["id"] for t in spec.get("added_tokens") or [])])


def byte_letters() -> dict[int, str]:
    """The visible letter that byte-level vocabularies write for each byte."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


def load_tokenizer(path: str):
    """A tokenizer of the tokenizers library, without truncation, padding or a word cache of its own."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer
    from tokenizers.models import BPE

    model = read_model(path)
    options = {k: model[k] for k in ("unk_token", "continuing_subword_prefix", "end_of_word_suffix") if model.get(k)}
    tokenizer = Tokenizer.from_file(path)
    tokenizer.model = BPE(vocab=model["vocab"], merges=[tuple(m) for m in model["merges"]], cache_capacity=0, **options)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@lru_cache(maxsize=2)
def library_encoder(path: str, keeps_spaces: bool) -> PieceEncoder:
    """This worker's encoder for a tokenizer file, by the tokenizers library.

    Words of Latin-1 letters, which no pattern cuts and whose lower case is
    plain, go straight to the library's model, with or without marks behind
    them; all other pieces take its whole pipeline.
    """
    tokenizer = load_tokenizer(path)
    model, letters = tokenizer.model, byte_letters()

    @lru_cache(maxsize=10_000)
    def plain(text: str) -> list[int]:
        return tokenizer.encode(text, add_special_tokens=False).ids

    def encode(pieces: list) -> list:
        ids: list = [None] * len(pieces)
        others = []
        for i, piece in enumerate(pieces):
            text = piece_text(piece) if keeps_spaces else piece
            # White space in front: a space belongs to the word, a line end stands alone.
            line = text[:1] == "\n"
            space = " " if text[:1] == " " else ""
            word = text[1:] if line or space else text
            body = word.rstrip(MARKS)
            if not body.isalpha() or not body.isascii() and max(body) >= "\u0100" or len(word) - len(body) > 8:
                others.append(i)
                continue
            end = word[len(body) :]
            if keeps_spaces:
                body = space + body
            else:
                body = body.lower()
            if keeps_spaces or not body.isascii():
                body = body.encode().decode("latin-1").translate(letters)
            found = [t.id for t in model.tokenize(body)]
            if line:
                found = plain("\n") + found
            ids[i] = found + plain(end) if end else found
        texts = [piece_text(pieces[i]) if keeps_spaces else pieces[i] for i in others]
        for i, e in zip(others, tokenizer.encode_batch_fast(texts, add_special_tokens=False)):
            ids[i] = e.ids
        return ids

    special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]

    def cut(text: str) -> list:
        # A special token ends a run of white space as the end of a text does.
        return [(text,)] if any(s in text for s in special) else line_pieces(text)

    return PieceEncoder(cut if keeps_spaces else plain_pieces, encode)
