"""Fingerprints from Lempel-Ziv phrases: texts that would compress each other are alike.

A text is parsed into dictionary phrases: each is the longest phrase seen so
far and one more character. The set of phrases is hashed into minimum-hash
signatures, whose agreement estimates the share of common phrases.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoppulse.llm.ranges import range_of, range_starts, shuffle_partitions

SLOTS = 128
EMPTY = np.uint64(np.iinfo(np.uint64).max)


def parse(text: str, known: set[str], phrase: str = "") -> tuple[list[str], str]:
    """The new phrases of a text, and its unfinished last one; adds the new ones to known.

    phrase is what an earlier part of the same text left unfinished.
    """
    new = []
    for letter in text:
        phrase += letter
        if phrase not in known:
            known.add(phrase)
            new.append(phrase)
            phrase = ""
    return new, phrase


def slots(phrases: list[str]) -> np.ndarray:
    """The least hash of the phrases in each slot; a hash's low bits name its slot."""
    hashes = np.fromiter((xxhash.xxh3_64_intdigest(p.encode("utf-8", "surrogatepass")) for p in phrases), np.uint64, len(phrases))
    least = np.full(SLOTS, EMPTY)
    np.minimum.at(least, (hashes % np.uint64(SLOTS)).astype(np.int64), hashes)
    return least


def signature(least: np.ndarray) -> np.ndarray:
    """16 bits for each slot; 0 stands for a slot without phrases."""
    mixed = (least >> np.uint64(20)) % np.uint64(65535) + np.uint64(1)
    return np.where(least == EMPTY, 0, mixed).astype("<u2")


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of phrases that two texts have in common, 0 to 1; 1 for two empty texts."""
    used = (a > 0) | (b > 0)
    return float((a == b)[used].mean()) if used.any() else 1.0


def fingerprint(text: str) -> np.ndarray:
    """Signature of a whole text."""
    new, rest = parse(text, set())
    return signature(slots(new + [rest] if rest else new))


def fingerprint_with_edit(text: str, other: str) -> tuple[np.ndarray, np.ndarray, str]:
    """Signatures of a text and of its edited form, and the edited form.

    The edit replaces the last half of the text by the start of other, as many
    characters if it has them. What both share is parsed once.
    """
    half = len(text) // 2
    start, edited_end = text[: len(text) - half], other[:half]
    known: set[str] = set()
    new, rest = parse(start, known)
    common = slots(new)
    found = []
    for end, dictionary in ((text[len(start) :], known.copy()), (edited_end, known)):
        more, last = parse(end, dictionary, rest)
        found.append(signature(np.minimum(common, slots(more + [last] if last else more))))
    return found[0], found[1], start + edited_end


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Fingerprints of all documents and of an edited form of each, and how alike they are.

    docs has doc_id (repeated ids are ordered by text) and text (null: empty);
    other columns are not read. The edited form ends in the start of the next
    document by doc_id; after the last comes the first. Returns doc_id,
    n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited and
    near_next.

    Documents are dealt into ranges of doc_id. The first document of a range
    also goes to the range before it, so that every task has all neighbours.
    """
    n = shuffle_partitions(docs)
    starts = range_starts(docs, "doc_id", n)
    ranges = len(starts)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), range_of("doc_id", starts).alias("range"))
    before = F.struct(F.pmod(F.col("range") - 1, F.lit(max(1, ranges))).alias("range"), F.lit(True).alias("follows"))
    own = F.struct("range", F.lit(False).alias("follows"))
    places = F.when(_is_start("doc_id", starts), F.array(own, before)).otherwise(F.array(own))
    dealt = texts.withColumn("place", F.explode(places)).select("place.*", "doc_id", "text")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            rows = []
            for number, follows, doc_id, text in zip(batch["range"], batch["follows"], batch["doc_id"], batch["text"]):
                if held and held[0] == number:
                    rows.append((*held[1:], text))
                held = None if follows else (number, doc_id, text)
            yield _compare(rows)

    columns = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    return dealt.repartitionById(n, F.col("range")).sortWithinPartitions("range", "follows", "doc_id", "text").mapInPandas(run, columns)


def _is_start(key: str, starts: list[int]):
    known = set(starts)

    @F.pandas_udf("boolean")
    def is_start(keys: pd.Series) -> pd.Series:
        return keys.isin(known)

    return is_start(F.col(key))


def _compare(rows: list[tuple[int, str, str]]) -> pd.DataFrame:
    """Results for documents with their next ones."""
    out = []
    prints = [(*fingerprint_with_edit(text, after), doc_id, len(text)) for doc_id, text, after in rows]
    for k, (own, edited, edited_text, doc_id, n_chars) in enumerate(prints):
        # The next document's fingerprint is at hand, except behind the last row.
        after = prints[k + 1][0] if k + 1 < len(prints) and rows[k + 1][1] == rows[k][2] else fingerprint(rows[k][2])
        digest = hashlib.sha256(edited_text.encode("utf-8", "surrogatepass")).hexdigest()
        out.append((doc_id, n_chars, digest, own.tobytes().hex(), edited.tobytes().hex(), likeness(own, edited), likeness(own, after)))
    return pd.DataFrame(out, columns=["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])
