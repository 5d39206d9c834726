"""Which order is its account's first, kept while orders stream in.

One keyed table holds two kinds of rows, in buckets: every order with its
flag, and every account that has ordered with its first order. A batch adds
both or neither. It reads only the buckets of its own orders and accounts: an
account's first order is known without looking at the others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoppulse.operators.orders import has_key, is_clean_message
from shoppulse.sources.keyed_table import GONE, KeyedTable
from shoppulse.sources.sinks import keep_one_per_key
from shoppulse.streaming.runner import start

#: Buckets of each kind of row. On a large cluster, as many as keep one bucket small enough for a task.
BUCKETS = 16
ORDER = ["id", "user_id", "create_time", "msg_offset", "is_first"]


def flags_table(spark: SparkSession, root: str) -> KeyedTable:
    columns = "key string, id string, user_id string, create_time string, msg_offset long, is_first string, bucket string"
    return KeyedTable(spark, f"{root.rstrip('/')}/first_orders", columns, ["key"], "bucket", removals=True)


def _bucket(kind: str, key: str, buckets: int) -> Column:
    return F.concat(F.lit(kind), F.pmod(F.xxhash64(key), F.lit(buckets)).cast("string"))


def _values(df: DataFrame, column: Column) -> list[str]:
    """The distinct buckets of a batch, of which there are at most BUCKETS."""
    return [r[0] for r in df.select(column).distinct().collect()]


def apply_orders(spark: SparkSession, messages: DataFrame, root: str, batch: int | None = None, buckets: int = BUCKETS) -> None:
    """Add a batch of order messages. Per id the highest msg_offset counts; a batch that was added before changes nothing.

    If an account's first order moves to a later time or to another account,
    the next one is searched among all stored orders. That is the only case
    in which more than the batch's own buckets are read.
    """
    table = flags_table(spark, root)
    clean = messages.where(is_clean_message(messages)).select("id", F.trim("user_id").alias("user_id"), "create_time", "msg_offset")
    new = keep_one_per_key(clean, ["id"], ["msg_offset"], latest=True).persist()
    stored = table.read(_values(new, _bucket("order-", "id", buckets))).select(
        "id", *[F.col(c).alias(f"old_{c}") for c in ORDER[1:]]
    )
    newer = F.col("old_msg_offset").isNull() | (F.col("msg_offset") > F.col("old_msg_offset"))
    changed = new.join(stored, "id", "left").where(newer).persist()
    try:
        moved = ~F.col("user_id").eqNullSafe(F.col("old_user_id")) | (F.col("create_time") > F.col("old_create_time"))
        left = changed.where((F.col("old_is_first") == "1") & moved).select(F.col("old_user_id").alias("user_id")).distinct()
        accounts = changed.select("user_id").where(has_key("user_id")).union(left).distinct()
        firsts = table.read(_values(accounts, _bucket("account-", "user_id", buckets))).join(accounts, "user_id", "left_semi").select(*ORDER)
        others = firsts
        if not left.isEmpty():
            orders = table.read([f"order-{k}" for k in range(buckets)]).join(left, "user_id", "left_semi").select(*ORDER)
            others = firsts.union(orders).distinct()
        # All that can be an account's first order now, with the flag it has.
        known = others.join(changed.select("id"), "id", "left_anti").select(*ORDER)
        orders = changed.select(*ORDER[:4], F.lit("new").alias("is_first")).unionByName(known)
        first = orders.where(has_key("user_id")).groupBy("user_id").agg(F.min(F.struct("create_time", "id", "msg_offset")).alias("first"))
        flag = F.when(F.col("first").isNotNull(), F.when(F.col("id") == F.col("first.id"), "1").otherwise("0"))
        flagged = orders.withColumnRenamed("is_first", "was").join(first, "user_id", "left").withColumn("is_first", flag)
        order_rows = flagged.where(~F.col("was").eqNullSafe(F.col("is_first"))).select(
            F.col("id").alias("key"), *ORDER, _bucket("order-", "id", buckets).alias("bucket"), F.lit(False).alias(GONE)
        )
        account_rows = accounts.join(first, "user_id", "left").select(
            F.col("user_id").alias("key"), F.col("first.id").alias("id"), "user_id", F.col("first.create_time").alias("create_time"),
            F.col("first.msg_offset").alias("msg_offset"), F.lit("1").alias("is_first"),
            _bucket("account-", "user_id", buckets).alias("bucket"), F.col("first").isNull().alias(GONE),
        )
        table.append(order_rows.unionByName(account_rows), batch)
    finally:
        changed.unpersist()
        new.unpersist()


def run(spark: SparkSession, orders_stream: DataFrame, root: str, available_now: bool = True):
    return start(orders_stream, lambda df, number: apply_orders(spark, df, root, number), f"{root}/_checkpoint", available_now)


def read_flags(spark: SparkSession, root: str, buckets: int = BUCKETS) -> DataFrame:
    """id, user_id, create_time and is_first ('1' or '0'; null without an account) of every order."""
    return flags_table(spark, root).read([f"order-{k}" for k in range(buckets)]).select("id", "user_id", "create_time", "is_first")
