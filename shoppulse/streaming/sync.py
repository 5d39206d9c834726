"""Order table in step with the database: order messages and later changes as one stream.

Both inputs become entries of the order book, so one query with one checkpoint
applies them, in whatever order they arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoppulse.operators.orders import is_clean_message
from shoppulse.streaming.order_book import apply_entries, order_changes, order_table, placed_orders
from shoppulse.streaming.runner import start


def run(spark: SparkSession, orders_stream: DataFrame, changes_stream: DataFrame, root: str, available_now: bool = True):
    entries = placed_orders(orders_stream.where(is_clean_message(orders_stream))).unionByName(order_changes(changes_stream))
    return start(entries, lambda batch, number: apply_entries(spark, batch, f"{root}/orders", number), f"{root}/_checkpoint", available_now)


def read_orders(spark: SparkSession, root: str, days: list[str] | None = None) -> DataFrame:
    """The current orders; with days, only the partitions of these creation days are read."""
    return order_table(spark, f"{root}/orders").read(days)
