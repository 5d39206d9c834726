"""From raw documents to packed training sequences, in stages.

Each stage takes (spark, docs, tables_dir) and returns what it keeps, which is
written as Parquet and read again as the next one's documents. All but the
last return the columns they are given.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoppulse.llm import packing, quality, repeats, simhash, toxicity
from shoppulse.session import new_work_dir


#: Bytes that 50 words of prose hardly ever fall short of.
SHORTEST_PASSAGE = 250


def _with_length(docs: DataFrame) -> DataFrame:
    """n_chars, where there is such a column, follows the text."""
    return docs.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in docs.columns else docs


def _with_row(docs: DataFrame) -> DataFrame:
    """Adds _row, which only rows with equal doc_id and text share; ids may be missing or repeated."""
    return docs.withColumn("_row", F.xxhash64("doc_id", "text"))


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove template lines, and documents of poor quality."""
    return _with_length(quality.clean_documents(docs))


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove toxic documents; documents without text stay."""
    model = toxicity.train(docs, spark.read.parquet(f"{tables_dir.rstrip('/')}/labels.parquet"))
    return toxicity.drop_toxic(docs, model)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of every group of near duplicates, keep the document with the smallest doc_id, once; one without id only if none has any."""
    rows = _with_row(docs)
    groups = simhash.near_duplicates(rows.select(F.col("_row").alias("doc_id"), "text")).select(F.col("doc_id").alias("_row"), "component_id")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "_row")
    firsts = rows.select("_row", "doc_id").join(groups.distinct(), "_row").groupBy("component_id").agg(F.min_by("_row", order).alias("_row"))
    return rows.join(firsts, "_row", "left_semi").dropDuplicates(["_row"]).select(*docs.columns)


def drop_repeats(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages that stand in several places: those of over 50 words, and all of 400 bytes and more."""
    rows = _with_row(docs)
    left = repeats.remove_repeats(rows.select(F.col("_row").alias("doc_id"), "text"), SHORTEST_PASSAGE, repeats.is_passage).select(F.col("doc_id").alias("_row"), repeats.as_text("data").alias("text"))
    return _with_length(rows.drop("text").join(left.dropDuplicates(["_row"]), "_row")).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the documents into training sequences."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality rules", quality_rules),
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeats),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages on the table documents; returns the packed pieces."""
    folder = new_work_dir(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
