"""All stages of the corpus pipeline on a small corpus. Texts, insults included, are made up for the test."""

import random

import corpus_pipeline


def test_pipeline_removes_copies_and_toxic_texts_and_packs_the_rest(spark, scratch_dir):
    rnd = random.Random(3)
    vocabulary = ["".join(rnd.choices("abcdefghijklmnoprstuvw", k=rnd.randrange(3, 9))) for _ in range(3000)]

    def prose(n=120):
        return " ".join(rnd.choices(vocabulary, k=n))

    clean = [prose() for _ in range(60)]
    toxic = [f"{prose(60)} you zorgwit {prose(60)}" for _ in range(30)]
    passage = prose(90)
    rows = [(i, t) for i, t in enumerate(clean + toxic)]
    rows += [(200, clean[0]), (201, clean[0]), (202, f"{prose()} {passage} {prose()}"), (203, f"{prose()} {passage} {prose()}")]
    rows += [(300, None), (301, ""), (None, prose()), (302, prose(6000))]
    docs = spark.createDataFrame([(i, t, "en", "host", len(t or ""), "x") for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long, length string")
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    labels = spark.createDataFrame([(i, 1, int(i >= 60)) for i in range(90)], "doc_id long, quality int, toxic int")
    labels.write.parquet(f"{scratch_dir}/labels.parquet")

    kept = spark.read.parquet(f"{scratch_dir}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, scratch_dir)
        assert kept.columns == docs.columns, name
    texts = {r.doc_id: r.text for r in kept.collect()}
    assert set(range(1, 60)) | {None, 202, 203, 302} <= set(texts)
    assert not set(range(60, 90)) & set(texts)
    assert len({0, 200, 201} & set(texts)) == 1
    assert passage not in texts[202] and passage not in texts[203]

    packed = corpus_pipeline.run(spark, scratch_dir).collect()
    assert {r.doc_id for r in packed} == set(texts)
    fill = {}
    for r in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == fill.get(r.sequence_id, 0)
        fill[r.sequence_id] = r.offset + r.length
    assert max(fill.values()) <= 2048


def test_passages_of_over_fifty_words_go_and_shorter_quotes_stay(spark):
    """Words of five letters: the passage is shorter than 400 bytes."""
    rnd = random.Random(5)

    def prose(n):
        return " ".join("".join(rnd.choices("abcdefghijklmnoprstuvw", k=5)) for _ in range(n))

    passage, quote = prose(54), prose(46)
    parts = [(prose(80), prose(80)) for _ in range(4)]
    texts = [f"{a} {shared} {b}" for (a, b), shared in zip(parts, [passage, passage, quote, quote])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    left = {r.doc_id: r.text for r in corpus_pipeline.drop_repeats(spark, docs, "").collect()}
    for i, (a, b) in enumerate(parts[:2]):
        # What stands right beside the passage may be equal by chance, like the spaces.
        assert a[:-5] in left[i] and b[5:] in left[i] and len(left[i]) <= len(a + b)
    assert [left[i] for i in (2, 3)] == texts[2:]
