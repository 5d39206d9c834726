"""Queries over the database change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoppulse.operators import cdc as C
from shoppulse.sources.tables import read_table


def _entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.qualifying_entries(read_table(spark, tables_dir, "change_feed"))


def cdc_filter_inserts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order-insert entries of the shop database, once per feed_id."""
    return C.filter_inserts(_entries(spark, tables_dir))


def cdc_flatten_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inserted order rows, one record per changed row."""
    return C.flatten_rows(_entries(spark, tables_dir))


def cdc_change_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change volume per day, database, table and operation."""
    return C.change_stats(read_table(spark, tables_dir, "change_feed"))
