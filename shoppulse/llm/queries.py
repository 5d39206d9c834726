"""The training-data operators applied to whole tables: (spark, tables_dir) -> DataFrame.

Tokenizer files are read from the folder in the environment variable
TOKENIZER_DIR, or from the one given.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoppulse.llm import bpe, filter_audit, language_model, merge_replay, packing, pages, phrases, quality, repeats, simhash, spelling, token_files, toxicity


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def _tokenizer(name: str, folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def packed_documents(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Where every piece of every document lies in training sequences of 2048 tokens."""
    return packing.pack_documents(_table(spark, tables_dir, "documents"), _tokenizer("byte_bpe_50k.json", tokenizers))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures and verdict for every document."""
    judged = quality.judge_documents(_table(spark, tables_dir, "documents"))
    measures = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select("doc_id", *measures, "base_failed", "kept", "n_removed_words")


def encoded_documents(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    return bpe.token_digests(_table(spark, tables_dir, "documents"), _tokenizer("word_bpe_49k.json", tokenizers))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What stays of every document without strings of 400 bytes that stand elsewhere too."""
    return repeats.repeat_digests(_table(spark, tables_dir, "documents"))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Phrase fingerprints of all documents, and how they react to an edit."""
    return phrases.fingerprint_documents(_table(spark, tables_dir, "documents"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and group of near duplicates of every document."""
    found = simhash.near_duplicates(_table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-probability of every document under a language model of the others."""
    return language_model.score_documents(_table(spark, tables_dir, "documents"))


def token_file_index(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Every document's ids as read back from binary token files; id 2 ends a document."""
    docs = _table(spark, tables_dir, "documents")
    return token_files.read_token_files(token_files.write_token_files(docs, _tokenizer("word_bpe_49k.json", tokenizers), 2))


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, by a model of the labelled ones."""
    docs = _table(spark, tables_dir, "documents")
    return toxicity.score_toxicity(docs, toxicity.train(docs, _table(spark, tables_dir, "labels")))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page."""
    return pages.extract_pages(_table(spark, tables_dir, "pages"))


def byte_encoded_documents(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of every document's byte-level token ids and of the bytes they decode to."""
    return merge_replay.token_digests(_table(spark, tables_dir, "documents"), _tokenizer("byte_bpe_multi_50k.tiktoken", tokenizers))


def spelling_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequent words with the form of which each is a variant. Every 199th run loses a letter first."""
    return spelling.spelling_variants(_table(spark, tables_dir, "documents"), drop_every=199)


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five document filters remove from each source, in every order."""
    return filter_audit.audit_filters(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))
