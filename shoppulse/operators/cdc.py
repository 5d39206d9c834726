"""Database change feed: keep order inserts, flatten rows, relay them as order messages.

An entry may be delivered twice with the same feed_id; copies are identical,
so one row per feed_id is kept. Database, table and operation are arguments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoppulse.functions.time import epoch_ms_to_date, timestamp_to_epoch_ms

ROW_ENTRY = "ROWDATA"

# Order fields carried by the flattened change rows.
FLAT_FIELDS = ["id", "user_id", "province_id", "total_amount", "create_time", "order_status"]


def row_count(c="row_data") -> F.Column:
    col = F.col(c)
    return F.when(col.isNull(), F.lit(0)).otherwise(F.size(col)).cast("int")


def qualifying_entries(feed: DataFrame, database: str = "shopdb", table: str = "order_info", operation: str = "INSERT") -> DataFrame:
    """Row-data entries of one operation on one table of one database, once per feed_id."""
    keep = (
        (F.col("entry_type") == ROW_ENTRY)
        & (F.col("db_name") == database)
        & (F.col("table_name") == table)
        & (F.col("event_type") == operation)
    )
    return feed.where(keep).dropDuplicates(["feed_id"])


def filter_inserts(entries: DataFrame) -> DataFrame:
    return entries.select("feed_id", "batch_id", "exec_ts", row_count().alias("row_count"))


def flatten_rows(entries: DataFrame, fields=FLAT_FIELDS) -> DataFrame:
    """One record per changed row from its after-image, with its 1-based position."""
    rows = entries.select("feed_id", F.posexplode("row_data").alias("pos", "row"))
    return rows.select(
        "feed_id",
        (F.col("pos") + 1).cast("int").alias("row_index"),
        *[F.col("row")[f].alias(f) for f in fields],
    )


def relay_messages(entries: DataFrame) -> DataFrame:
    """One JSON order message per inserted row: every map key as a string member (or null)."""
    rows = entries.select("feed_id", F.posexplode("row_data").alias("pos", "row"))
    return rows.select(
        "feed_id",
        (F.col("pos") + 1).cast("int").alias("row_index"),
        F.to_json("row").alias("value"),
    )


def change_stats(feed: DataFrame) -> DataFrame:
    """Row-data entries and changed rows per day, database, table and operation."""
    entries = (
        feed.where(F.col("entry_type") == ROW_ENTRY)
        .select(
            "feed_id",
            epoch_ms_to_date(timestamp_to_epoch_ms("exec_ts")).alias("day"),
            "db_name", "table_name", "event_type",
            row_count().alias("n"),
        )
        .dropDuplicates(["feed_id"])
    )
    return entries.groupBy("day", "db_name", "table_name", "event_type").agg(
        F.count("*").alias("entries"), F.sum("n").cast("long").alias("changed_rows")
    )
