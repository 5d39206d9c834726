"""Rebuild the daily active device table from the raw log archive.

The stream keeps the DAU table current; when late rows were dropped or the
table is lost, this batch job recomputes every day present in the archive and
overwrites exactly those log_date partitions. Days the archive lacks are left
as they are, and running it twice gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoppulse.operators.ingest import archive_first_starts, parsed_lines
from shoppulse.streaming.dau import dau_table, read_dau_table


def backfill_dau(spark: SparkSession, log_lines: DataFrame, table: str) -> DataFrame:
    """Overwrite the archive's days in the DAU table and return the table."""
    stored = dau_table(spark, table)
    stored.replace(archive_first_starts(parsed_lines(log_lines)).select(*stored.names))
    return read_dau_table(spark, table)
