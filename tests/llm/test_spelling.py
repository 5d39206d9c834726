"""Spelling variants against a comparison of all words with all others."""

import random
import re
from collections import Counter
from zlib import crc32

import numpy as np

from shoppulse.llm import spelling


def near(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain(rows, drop_every=None):
    counts = Counter()
    for doc_id, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = "".join(c.lower() if c.isascii() else c for c in run)
            h = crc32(f"{'' if doc_id is None else doc_id}:{word}".encode())
            if drop_every and h % drop_every == 0:
                word = word[: h % len(word)] + word[h % len(word) + 1 :]
            counts[word] += 1
    counts = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    form, found = {}, {}
    for w, n in counts.items():
        others = [o for o in counts if near(w, o)]
        best = min(others, key=lambda o: (-counts[o], o), default=None)
        form[w] = best if best and counts[best] >= 5 * n else None
        found[w] = len(others)
    out = set()
    for w, n in counts.items():
        root = w
        while form[root]:
            root = form[root]
        out.add((w, form[w], root, n, found[w], counts.get(form[w])))
    return out


def test_variants_equal_a_comparison_of_all_words(spark):
    rnd = random.Random(4)
    stems = ["".join(rnd.choices("abÀéÉ", k=rnd.choice([6, 6, 7, 8, 30]))) for _ in range(25)]
    words = []
    for stem in stems:
        # Chains of variants, each much rarer than the one before.
        for n in (300, 40, 6):
            words += [stem] * n
            at = rnd.randrange(len(stem))
            stem = rnd.choice([stem[:at] + "b" + stem[at + 1 :], stem[:at] + stem[at + 1 :], stem[:at] + "a" + stem[at:]])
    rnd.shuffle(words)
    rows = [(i if i % 9 else None, rnd.choice([" ", "-", "中", "7"]).join(words[i::50])) for i in range(50)]
    rows += [(3, None), (4, ""), (4, ""), (5, "short ÷×÷×÷× " * 6), (6, "A" * 3000 + " "), *[(7, "A" * 2999)] * 30, *[(8, "A" * 3000)] * 4]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, n int")
    for every in (None, 7):
        found = list(map(tuple, spelling.spelling_variants(docs, every).collect()))
        assert set(found) == plain(rows, every) and len(found) == len(set(found))
    assert any(r[1] and r[1] != r[2] for r in plain(rows))


def test_no_words(spark):
    docs = spark.createDataFrame([(1, None), (2, "a few short words")], "doc_id long, text string")
    assert spelling.spelling_variants(docs).count() == 0


def test_blocks_longer_than_a_tile_and_a_batch(spark):
    """All words of one block, which arrives in many batches."""
    words = [f"{a}{b}{c}xyz" for a in "abcdefghij" for b in "abcdefghij" for c in "abcdefghij"]
    table = spark.createDataFrame([(w, 5) for w in words], "word string, n long")
    size = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "70")
    try:
        found = spelling.near_words(table).select("word", "other").collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", size)
    assert len(found) == len(set(found)) == len(words) * 27
    assert all(near(*r) for r in found)


def test_tile_pairs_are_all_pairs_of_a_block():
    block = np.repeat(np.arange(5), [1, 200, 3, 64, 129])
    found = [p for i, j in spelling.tile_pairs(block) for p in zip(i.tolist(), j.tolist())]
    wanted = {(i, j) for i in range(len(block)) for j in range(i + 1, len(block)) if block[i] == block[j]}
    assert len(found) == len(wanted) and set(found) == wanted
