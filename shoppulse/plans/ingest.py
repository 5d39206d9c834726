"""Queries over the raw collector lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoppulse.operators import ingest as I
from shoppulse.sources.tables import read_table


def _parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.parsed_lines(read_table(spark, tables_dir, "log_lines"))


def raw_log_validate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each raw line is one JSON object."""
    return I.validate(read_table(spark, tables_dir, "log_lines"))


def stamp_ingest_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid objects with ts replaced by the collector's arrival time."""
    return I.stamped(_parsed(spark, tables_dir)).select("line_id", "value")


def route_by_log_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The topic of each valid object."""
    return I.routed(_parsed(spark, tables_dir))


def parse_startup_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Start-topic objects as typed start records."""
    return I.parse_start_logs(_parsed(spark, tables_dir))


def parse_event_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Action-topic objects as typed action records."""
    return I.parse_action_logs(_parsed(spark, tables_dir))


def log_reject_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per arrival day: lines, rejects and routed lines."""
    return I.reject_stats(_parsed(spark, tables_dir))


def client_clock_skew(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per arrival day: missing and skewed client timestamps."""
    return I.clock_skew(_parsed(spark, tables_dir))


def dau_archive_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily active device table rebuilt from the raw archive by the backfill job."""
    from shoppulse.session import new_work_dir
    from shoppulse.streaming.backfill import backfill_dau

    table = new_work_dir(spark, "dau_archive_backfill") + "/dau"
    lines = read_table(spark, tables_dir, "log_lines")
    return backfill_dau(spark, lines, table)
