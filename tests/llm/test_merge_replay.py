"""Byte-level encoding against the tiktoken library."""

import hashlib
import os
import random

import tiktoken

from shoppulse.llm import merge_replay

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Made up to mix scripts, contractions and every kind of white space.
PARTS = ["a", "b", " ", "\n", "\t", "'s", "'", "12", "é", "中", "!", "  ", "\n\n", "\r\n", " ", " ", "The", "ing", "\x1c", "\x85", "😀", "aaaa"]


def ranks_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def library(ranks):
    return tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_ids_equal_the_librarys():
    encoder = merge_replay.VocabularyEncoder(merge_replay.MergeRanks.read(ranks_file()), kept=1000)
    known = library(encoder.ranks.ranks)
    rnd = random.Random(5)
    texts = ["".join(rnd.choices(PARTS, k=rnd.randrange(14))) for _ in range(5000)]
    texts += ["", "ab" * 5000, " " * 999, "x" * 30_000 + " y", "word " * 20_000]
    for text, ids in zip(texts, encoder.texts(texts), strict=True):
        assert ids.tolist() == known.encode_ordinary(text), text[:60]
        assert encoder.decode(ids) == text.encode()


def test_every_code_point_is_cut_as_the_library_cuts_it():
    encoder = merge_replay.VocabularyEncoder(merge_replay.MergeRanks.read(ranks_file()))
    known = library(encoder.ranks.ranks)
    points = [chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000]
    texts = ["".join(f"a{c}1{c}!" for c in points[at : at + 1000]) for at in range(0, len(points), 1000)]
    assert [i.tolist() for i in encoder.texts(texts)] == known.encode_ordinary_batch(texts, num_threads=2)


def test_replay_equals_step_by_step_merging_for_any_ranks():
    """Also where a merge makes a pair that should have come earlier."""
    rnd = random.Random(2)
    for _ in range(60):
        tokens = {bytes([b]) for b in range(256)}
        while len(tokens) < 256 + 25:
            tokens.add(bytes(rnd.choices(b"abc", k=rnd.randrange(2, 6))))
        order = sorted(tokens, key=lambda t: (len(t) > 1, rnd.random()))
        ranks = merge_replay.MergeRanks({t: i for i, t in enumerate(order)})
        words = [bytes(rnd.choices(b"abc", k=rnd.randrange(1, 15))) for _ in range(200)]
        ids, counts = ranks.replay(words)
        assert ids.tolist() == [i for w in words for i in ranks.merge(w)]
        assert counts.tolist() == [len(ranks.merge(w)) for w in words]


def test_no_token_merges_with_the_end_of_its_word():
    """Here the token behind "bc" merges with the token of rank 0."""
    order = [b"a", *(bytes([b]) for b in range(256) if b != ord("a")), b"bc", b"cb", b"cba"]
    ranks = merge_replay.MergeRanks({t: i for i, t in enumerate(order)})
    ids, counts = ranks.replay([b"bc", b"cba"])
    assert (ids.tolist(), counts.tolist()) == ([256, 258], [1, 1])


def test_digests_of_odd_rows(spark):
    big = 1152921504606846977
    rows = [(big, "It's a test.\n\nIt's a test.", "x"), (None, "naïve 中文", "y"), (7, None, "z"), (7, None, "z"), (8, "", "w")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")
    found = merge_replay.token_digests(docs, ranks_file()).collect()
    known = library(merge_replay.MergeRanks.read(ranks_file()).ranks)

    def expected(doc_id, text):
        ids = known.encode_ordinary(text or "")
        return doc_id, len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(), hashlib.sha256((text or "").encode()).hexdigest()

    assert sorted(map(tuple, found), key=repr) == sorted((expected(d, t) for d, t, _ in rows), key=repr)
    assert merge_replay.token_digests(docs.limit(0), ranks_file()).count() == 0


def test_documents_decode_to_their_texts(spark):
    docs = spark.createDataFrame([(1, "one two\nthree"), (2, None), (3, "ещё раз")], "doc_id long, text string")
    back = merge_replay.decode_documents(merge_replay.encode_documents(docs, ranks_file()), ranks_file())
    assert {r.doc_id: bytes(r.data).decode() for r in back.collect()} == {1: "one two\nthree", 2: "", 3: "ещё раз"}
