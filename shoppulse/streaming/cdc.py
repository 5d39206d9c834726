"""Change-feed relay: turn order inserts in the change log into order messages.

Per micro-batch the qualifying entries are kept once per feed_id, also
against entries already relayed by earlier batches (a redelivery lands a few
entries later, often in the next batch), and each inserted row becomes one
JSON message keyed by (feed_id, row_index) on the order topic.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoppulse.functions.time import epoch_ms_to_date, timestamp_to_epoch_ms
from shoppulse.operators.cdc import qualifying_entries, relay_messages
from shoppulse.session import path_exists
from shoppulse.streaming.runner import partition_text, read_stored, start, write_with_batch


@dataclass
class RelayPaths:
    root: str

    @property
    def messages(self):
        return f"{self.root}/order_topic"

    @property
    def checkpoint(self):
        return f"{self.root}/_checkpoint"


def process_batch(spark: SparkSession, batch: DataFrame, batch_id: int, paths: RelayPaths, database: str, table: str, operation: str) -> None:
    entries = qualifying_entries(batch, database, table, operation).withColumn(
        "exec_date", epoch_ms_to_date(timestamp_to_epoch_ms("exec_ts"))
    ).persist()
    try:
        days = [r[0] for r in entries.select("exec_date").distinct().collect()]
        if not days:
            return
        if path_exists(spark, paths.messages):
            sent = (
                partition_text(spark.read.parquet(paths.messages), "exec_date")
                .where(F.col("exec_date").isin(days) & (F.col("batch_id") < int(batch_id)))
                .select("feed_id")
                .distinct()
            )
            entries_new = entries.join(sent, "feed_id", "left_anti")
        else:
            entries_new = entries
        msgs = relay_messages(entries_new).join(entries_new.select("feed_id", "exec_date"), "feed_id")
        write_with_batch(msgs, paths.messages, batch_id, "exec_date")
    finally:
        entries.unpersist()


def run(spark: SparkSession, feed_stream: DataFrame, root: str, database: str = "shopdb", table: str = "order_info",
        operation: str = "INSERT", available_now: bool = True):
    paths = RelayPaths(root)
    return start(
        feed_stream,
        lambda df, bid: process_batch(spark, df, bid, paths, database, table, operation),
        paths.checkpoint,
        available_now,
    )


def read_messages(spark: SparkSession, root: str) -> DataFrame:
    return read_stored(spark, RelayPaths(root).messages, "feed_id long, row_index int, value string")
