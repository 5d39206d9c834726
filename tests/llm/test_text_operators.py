"""Training-data operators on small rows, against brute force or an exact round trip. All texts are made up."""

import collections
import hashlib
import math
import os
import random
import re
import zlib
from pathlib import Path

import numpy as np
import pytest

from shoppulse.llm import bpe, language_model, packing, pages, phrases, pieces, quality, repeats, simhash, token_files, toxicity

TOKENIZERS = os.environ["TOKENIZER_DIR"]
ODD = [" ", "  ", "\n", "\t", "a", "B", "é", "é", "'s", "!", "12", "Σ", "İ", "\x1c", "\x85", "<|endoftext|>", "😀", "½", "漢字", "word", "haha"]
ROWS = [(9, None), (8, ""), (7, "ab " * 900), (6, "A b c d"), (5, "a B c D"), (4, "x" * 3000)]


def odd_texts(n, seed=1):
    rng = random.Random(seed)
    return ["".join(rng.choices(ODD, k=rng.randint(0, 30))) for _ in range(n)]


def frame(spark, rows):
    # Columns with clashing names show that only doc_id and text are read.
    return spark.createDataFrame([(i, t, "s", i) for i, t in rows], "doc_id long, text string, source string, length long")


@pytest.mark.parametrize("name, spaces", [("word_bpe_49k.json", False), ("byte_bpe_50k.json", True)])
def test_pieces_give_the_ids_of_whole_texts(name, spaces):
    from tokenizers import Tokenizer

    path = os.path.join(TOKENIZERS, name)
    whole = Tokenizer.from_file(path)
    for text, ids in zip(odd_texts(2000), pieces.library_encoder(path, spaces).texts(odd_texts(2000))):
        assert ids.tolist() == whole.encode(text, add_special_tokens=False).ids


def test_speculative_encoding_and_decoding_match_the_library(spark):
    from tokenizers import Tokenizer

    path = os.path.join(TOKENIZERS, "word_bpe_49k.json")
    whole = Tokenizer.from_file(path)
    rows = [*ROWS, *enumerate(odd_texts(300), 10)]
    encoded = bpe.encode_documents(frame(spark, rows), path)
    texts = {r.doc_id: r.text for r in bpe.decode_documents(encoded, path).collect()}
    got = {r.doc_id: np.frombuffer(r.ids, "<u4").tolist() for r in encoded.collect()}
    for doc_id, text in rows:
        ids = whole.encode(text or "", add_special_tokens=False).ids
        assert got[doc_id] == ids
        assert texts[doc_id] == whole.decode(ids, skip_special_tokens=False)


@pytest.mark.parametrize("bits", [1, 7, 8, 13, 16, 17, 32])
def test_packed_ids_come_back(bits):
    ids = np.random.default_rng(bits).integers(0, 2**bits, 777, dtype=np.uint64).astype(np.uint32)
    assert (token_files.unpack(token_files.pack(ids, bits), 777, bits) == ids).all()


def test_token_files_hold_all_documents_in_order(spark):
    path = os.path.join(TOKENIZERS, "word_bpe_49k.json")
    rows = [*ROWS, *enumerate(odd_texts(100), 10)]
    files = token_files.write_token_files(frame(spark, rows), path, 2)
    got = sorted(token_files.read_token_files(files).collect())
    start = 0
    encoder = pieces.library_encoder(path, False)
    for r, (doc_id, text) in zip(got, sorted(rows, key=lambda r: r[0])):
        ids = np.append(next(encoder.texts([text or ""])), 2).astype("<u4")
        assert tuple(r) == (doc_id, start, len(ids), zlib.crc32(ids))
        start += len(ids)
    assert token_files.read_token_files(token_files.write_token_files(frame(spark, []), path, 2)).count() == 0


@pytest.mark.parametrize("block", [16_384, 40])
def test_packing_places_every_token_once(spark, block):
    rng = random.Random(4)
    rows = [*ROWS, *((i, "word " * rng.randint(0, 150)) for i in range(10, 200)), (7, "again"), (7, "again")]
    placed = packing.pack_documents(frame(spark, rows), os.path.join(TOKENIZERS, "byte_bpe_50k.json"), capacity=256, block_pieces=block).toPandas()
    by_place = placed.sort_values(["sequence_id", "offset"]).groupby("sequence_id")["length"]
    assert (by_place.cumsum() - placed["length"] == placed["offset"]).all()
    assert by_place.sum().max() <= 256
    assert len(by_place) <= math.ceil(placed["length"].sum() / 256) * 1.1
    assert set(placed["doc_id"]) == {i for i, _ in rows}


def test_quality_measures_match_brute_force(spark):
    rng = random.Random(1)
    parts = ["a ", "b ", "c\n", "\t", "#", "é ", "\x0b", "\r\n", "  ", "\x85", "😀 "]
    rows = [*ROWS, *((i, "".join(rng.choices(parts, k=rng.randint(0, 60)))) for i in range(10, 400))]
    got = {r.doc_id: r for r in quality.judge_documents(frame(spark, rows)).collect()}
    for doc_id, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        often = collections.Counter(windows)
        repeated = {k for i, w in enumerate(windows) if often[w] > 1 for k in range(i, i + 5)}
        r = got[doc_id]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated))
        assert r.base_failed == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))


def test_template_lines_go_but_copies_stay(spark):
    rng = random.Random(2)
    body = lambda: " ".join(str(rng.random()).replace(".", "x") for _ in range(30))
    copied = body() + "\n" + body()
    rows = [(i, "Home | News\n" + body()) for i in range(40)] + [(100 + i, copied) for i in range(40)] + [(200, "Home | News\nbye now")]
    kept = {r.doc_id: r.text for r in quality.clean_documents(frame(spark, rows)).collect()}
    assert all("Home" not in kept[i] for i in range(40))
    assert all(kept[100 + i] == copied for i in range(40))
    assert 200 not in kept


def test_long_templates_do_not_make_their_holders_copies(spark):
    rng = random.Random(3)
    words = lambda n: " ".join(str(rng.random()).replace(".", "x") for _ in range(n))
    licence = words(120)
    rows = [(i, licence + "\n" + words(6)) for i in range(40)] + [(100 + i, words(30)) for i in range(40)]
    got = {r.doc_id: r for r in quality.judge_documents(frame(spark, rows)).collect()}
    assert all(got[i].n_removed_words == 120 and not got[i].kept for i in range(40))
    assert all(got[100 + i].kept for i in range(40))


def test_repeated_rows_are_cleaned_once_each(spark):
    body = lambda i: "Home page of the town\n" + " ".join(chr(97 + i % 26) * (i // 26 + 1) + chr(97 + k) for k in range(9))
    rows = [(i, body(i)) for i in range(30)] + [(1, body(1)), (1, body(2)), (None, body(3)), (None, body(3))]
    kept = collections.Counter((r.doc_id, r.text) for r in quality.clean_documents(frame(spark, rows)).collect())
    assert kept == collections.Counter((i, t.split("\n")[1]) for i, t in rows)


def test_repeats_match_brute_force(spark, monkeypatch):
    rng = random.Random(2)
    text = lambda n: " ".join("".join(rng.choices("abcdeé", k=rng.randint(1, 8))) for _ in range(n))
    shared = [text(60) for _ in range(8)]
    rows = [*ROWS, *((i, " ".join(rng.choice(shared)[rng.randint(0, 80) :] if rng.random() < 0.6 else text(20) for _ in range(4))) for i in range(10, 120))]
    data = [(t or "").encode() for _, t in rows]
    often = collections.Counter(d[i : i + 100] for d in data for i in range(len(d) - 99))
    for most in (4096, 3):
        monkeypatch.setattr(repeats, "MOST_SORTED", most)
        got = {r.doc_id: r for r in repeats.repeat_digests(frame(spark, rows), 100).collect()}
        for (doc_id, _), d in zip(rows, data):
            gone = {k for i in range(len(d) - 99) if often[d[i : i + 100]] > 1 for k in range(i, i + 100)}
            kept = bytes(b for k, b in enumerate(d) if k not in gone)
            assert (got[doc_id].n_removed, got[doc_id].kept_sha256) == (len(gone), hashlib.sha256(kept).hexdigest())


def test_matches_cover_what_any_two_places_share():
    rng = random.Random(4)
    few = lambda most: [bytes(rng.choices(b"ab", k=rng.randint(0, most))) for _ in range(n)]
    for n in [1, 2, 3, *(rng.randint(4, 25) for _ in range(200))]:
        before, behind = few(6), few(9)
        for i, spans in enumerate(repeats.matches(before, behind, 6)):
            both = [(repeats.common(before[i], before[j]), repeats.common(behind[i], behind[j])) for j in range(n) if j != i]
            wanted = {k for back, ahead in both if back + ahead >= 6 for k in range(-back, ahead)}
            assert {k for a, b in spans for k in range(a, b)} == wanted


def test_deep_shallow_order_sorts():
    rng = random.Random(3)
    for _ in range(200):
        some = [b"a" * rng.choice([0, 70]) + bytes(rng.choices(b"ab", k=rng.randint(0, 90))) for _ in range(12)]
        assert [some[i] for i in repeats.deep_shallow_order(some)] == sorted(some)


@pytest.mark.parametrize("most", [1, 2, 3])
def test_simhash_links_match_all_pairs(spark, most):
    from shoppulse.operators.graph import connected_components

    rng = np.random.default_rng(5)
    prints = set(rng.integers(-(2**63), 2**63 - 1, 60).tolist())
    for p in list(prints):
        for _ in range(4):
            mask = np.bitwise_or.reduce(np.uint64(1) << rng.choice(64, rng.integers(1, 6), replace=False).astype(np.uint64))
            p = int(np.int64(p) ^ mask.view(np.int64))
            prints.add(p)
    prints = sorted(prints)
    unsigned = np.array(prints, np.int64).view(np.uint64)
    near = np.bitwise_count(unsigned[:, None] ^ unsigned[None, :]) <= most
    want = np.arange(len(prints))
    while (lower := np.where(near, want[None, :], len(prints)).min(axis=1)).tolist() != want.tolist():
        want = lower
    links = simhash.links(spark.createDataFrame([(p,) for p in prints], "fp long"), most)
    got = {p: p for p in prints} | {r.node: r.component for r in connected_components(links).collect()}
    assert [got[p] for p in prints] == [prints[i] for i in want]


def test_near_duplicates_ignore_case_and_join_empty_texts(spark):
    got = {r.doc_id: r.component_id for r in simhash.near_duplicates(frame(spark, ROWS)).collect()}
    assert got[5] == got[6] == 5 and got[8] == got[9] == 8


def test_phrase_fingerprints_of_neighbours(spark):
    rows = sorted([*ROWS, *enumerate(odd_texts(60), 10)], key=lambda r: r[0])
    got = {r.doc_id: r for r in phrases.fingerprint_documents(frame(spark, rows)).collect()}
    for (doc_id, text), (_, after) in zip(rows, rows[1:] + rows[:1]):
        text, after = text or "", after or ""
        edited = text[: len(text) - len(text) // 2] + after[: len(text) // 2]
        own, changed, next_one = map(phrases.fingerprint, (text, edited, after))
        r = got[doc_id]
        assert r.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert (r.fingerprint, r.edited_fingerprint) == (own.tobytes().hex(), changed.tobytes().hex())
        assert (r.near_edited, r.near_next) == (phrases.likeness(own, changed), phrases.likeness(own, next_one))


def test_language_model_beats_word_frequencies_on_held_out_texts(spark, monkeypatch):
    monkeypatch.setattr(language_model, "TABLE_WORDS", 5)
    rng = random.Random(6)
    rows = [*ROWS, *((i, " ".join(rng.choice(["red fox", "blue sea", "old oak"]) for _ in range(20)) + f" n{i}") for i in range(10, 300))]
    got = language_model.score_documents(frame(spark, rows)).toPandas().set_index("doc_id")
    words = lambda t: [*(t or "").encode().lower().split(), 0]
    known = collections.Counter(w for i, t in rows if zlib.crc32(str(i).encode()) % 7 != 2 for w in words(t))
    total = sum(known.values()) + len(known) + 1
    for i, text in rows:
        assert got.base_score[i] == pytest.approx(sum(math.log10((known[w] + 1) / total) for w in words(text)))
        assert got.n_known[i] == sum(known[w] > 0 for w in words(text))
    held_out = got[got.held_out]
    assert held_out.score.sum() > held_out.base_score.sum()


def held_out_ids(count, start, held_out):
    return [i for i in range(start, start + 20 * count) if (zlib.crc32(str(i).encode()) % 7 == 2) == held_out][:count]


def test_language_model_knows_pairs_of_rare_words(spark, monkeypatch):
    monkeypatch.setattr(language_model, "TABLE_WORDS", 50)
    monkeypatch.setattr(language_model, "TABLE_PAIRS", 50)
    rng = random.Random(9)
    # 1,500 made-up pairs, so 3,000 words, all about equally rare.
    learned = [(i, " ".join(f"a{k} b{k}" for k in rng.choices(range(1500), k=40))) for i in held_out_ids(400, 0, False)]
    good, bad = held_out_ids(2, 10_000, True)
    rows = [*learned, (good, " ".join(f"a{k} b{k}" for k in range(100))), (bad, " ".join(f"a{k} b{k + 1}" for k in range(100)))]
    got = {r.doc_id: r.score for r in language_model.score_documents(frame(spark, rows)).collect()}
    assert got[good] > got[bad] + 100


def test_language_model_stores_few_bytes_for_each_token(spark, monkeypatch):
    from shoppulse.session import shared_dir

    monkeypatch.setattr(language_model, "TABLE_PAIRS", 5000)
    folder = Path(shared_dir(spark).removeprefix("file:"))
    stored = lambda: sum(f.stat().st_size for f in folder.rglob("*") if f.is_file())
    rng = random.Random(10)
    # Made-up words, nearly all of whose pairs stand in one place.
    rows = [(i, " ".join(f"w{k}" for k in rng.choices(range(3000), k=300))) for i in range(300)]
    before = stored()
    assert language_model.score_documents(frame(spark, rows)).count() == 300
    assert stored() - before < 14 * 300 * 301


def test_language_model_probabilities_sum_to_one_at_most(spark):
    # Every training text is a word of its own, so some words stand only in the part that the weights are learned from.
    learned = [(i, f"w{i}") for i in held_out_ids(300, 0, False)]
    asked = held_out_ids(301, 10_000, True)
    rows = [*learned, *zip(asked, [*(t for _, t in learned), "unknown"])]
    got = {r.doc_id: r.score for r in language_model.score_documents(frame(spark, rows)).collect()}
    assert sum(10 ** got[i] for i in asked) <= 1


def test_toxicity_on_held_out_texts(spark):
    rng = random.Random(8)
    clean = ["river", "stone", "window", "garden", "letter", "quiet", "morning", "paper", "table", "music"]
    # Stand-ins for insults.
    rows, labels = [], []
    for i in range(600):
        bad = i % 4 == 0
        words = rng.choices(clean, k=30) + ([rng.choice(["grubwort", "snotling"])] if bad else [])
        rng.shuffle(words)
        rows.append((i, " ".join(words)))
        labels.append((i, int(bad)))
    docs = frame(spark, [*rows, (1000, None), (1001, "a grubxwort indeed")])
    model = toxicity.train(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
    got = {r.doc_id: r for r in toxicity.score_toxicity(docs, model).collect()}
    right = [got[i].predicted == y for i, y in labels if got[i].held_out]
    assert sum(right) / len(right) > 0.95
    assert got[1000].predicted == 0
    assert got[1001].score > got[1].score


def test_insults_late_in_long_runs_count(spark):
    # Stand-ins for insults, and runs without spaces.
    model = toxicity.fit_words(["grubwort", "snotling"], [5, 5], ["river", "stone", "window", "garden"], 6)
    run = "riverstonewindowgarden" * 3
    texts = [run, run + "grubwort", "grubwort" + run]
    clean, late, early = (m for m, _ in toxicity.WordMargins(model).worst(texts))
    assert late > clean and early > clean


def test_stages_keep_rows_with_missing_and_repeated_ids(spark):
    import corpus_pipeline

    rng = random.Random(12)
    text = lambda: " ".join(str(rng.random()) for _ in range(40))
    a, b, c, d = (text() for _ in range(4))
    docs = frame(spark, [(None, a), (None, b), (1, c), (1, d), (2, c), (None, d), (1, d)])
    want = sorted([("None", a), ("None", b), ("1", c), ("1", d)])
    for stage in (corpus_pipeline.drop_near_duplicates, corpus_pipeline.drop_repeats):
        docs = stage(spark, docs, "")
        assert sorted((str(r.doc_id), r.text) for r in docs.collect()) == want


def test_unmarked_adverts_that_rotate_go(spark):
    # Made-up pages with one of eight adverts each; a heading that articles have in common stays.
    page = lambda i: f"<article>{'' if i % 5 else '<h2>Summary</h2>'}<p>Story {i}</p><div>Offer {'abcdefgh'[i % 8]}: buy now</div><p>End {i}</p></article>"
    plain = lambda i: f"<body><p>Story {i}</p><div><b>Offer</b> {'abcdefgh'[i % 8]}</div></body>"
    rows = [(i, f"http://a.example/{i}", page(i)) for i in range(100)] + [(100 + i, f"http://b.example/{i}", plain(i)) for i in range(100)]
    got = {r.page_id: r.text for r in pages.extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[1] == "Story 1 End 1" and got[5] == "Summary Story 5 End 5"
    assert not any("Offer" in t for t in got.values())


def test_pages_lose_templates_and_markup(spark):
    page = lambda i: (
        f"<html><head><title>t</title></head><body><nav>Menu</nav><div><p>Sign up today</p></div>"
        f"<h1>Title {i}</h1><p>Text&nbsp;&amp; <i>mo</i>re {i}<p>End<script>if (a<b) x()</script><div class='comments'>first!</div><footer>f</footer></body>"
    )
    rows = [(i, f"http://a.example/{i}", page(i)) for i in range(20)] + [(50, "http://b.example/", page(50)), (51, None, None), (52, "x", "<p>open")]
    got = {r.page_id: r.text for r in pages.extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[3] == "Title 3 Text & more 3"
    assert got[50] == "Sign up today Title 50 Text & more 50 End"
    assert got[51] == "" and got[52] == "open"
