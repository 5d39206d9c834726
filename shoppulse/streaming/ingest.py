"""Collector stream: validate raw lines, stamp arrival time, archive and route.

Per micro-batch: rejected lines go to a rejects folder with their raw body;
every valid line, re-stamped with its arrival time, is archived under its
arrival date and written to the start or action topic. All outputs are keyed
by batch id, so a retry replaces its own files and nothing is written twice.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from shoppulse.operators.ingest import parsed_lines, rejects, stamped
from shoppulse.sources.sinks import write_topic_files
from shoppulse.streaming.runner import read_stored, start, write_with_batch


@dataclass
class IngestPaths:
    root: str

    @property
    def archive(self):
        return f"{self.root}/archive"

    @property
    def rejects(self):
        return f"{self.root}/rejects"

    @property
    def topics(self):
        return f"{self.root}/topics"

    @property
    def checkpoint(self):
        return f"{self.root}/_checkpoint"


def process_batch(spark: SparkSession, batch: DataFrame, batch_id: int, paths: IngestPaths) -> None:
    parsed = parsed_lines(batch).persist()
    try:
        bad = rejects(parsed)
        if bad.limit(1).count():
            write_with_batch(bad, paths.rejects, batch_id, "log_date")
        good = stamped(parsed).persist()
        if good.limit(1).count():
            write_with_batch(good, paths.archive, batch_id, "log_date")
            write_topic_files(good, paths.topics, batch_id)
        good.unpersist()
    finally:
        parsed.unpersist()


def run(spark: SparkSession, lines_stream: DataFrame, root: str, available_now: bool = True):
    paths = IngestPaths(root)
    return start(lines_stream, lambda df, bid: process_batch(spark, df, bid, paths), paths.checkpoint, available_now)


def read_routed(spark: SparkSession, root: str) -> DataFrame:
    schema = "line_id long, log_date string, topic string, value string"
    return read_stored(spark, IngestPaths(root).archive, schema)


def read_rejects(spark: SparkSession, root: str) -> DataFrame:
    return read_stored(spark, IngestPaths(root).rejects, "line_id long, body string")
