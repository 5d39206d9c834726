"""Order queries over the order topic's messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoppulse.operators import activity as A
from shoppulse.operators import orders as O
from shoppulse.sources.tables import read_table


def _orders(spark: SparkSession, tables_dir: str, *cols) -> DataFrame:
    return read_table(spark, tables_dir, "order_info", list(cols) or None)


def _clean(spark: SparkSession, tables_dir: str, *extra) -> DataFrame:
    raw = _orders(spark, tables_dir, "id", "msg_offset", "create_time", "total_amount", *extra)
    return O.clean_orders(raw, extra)


def parse_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each message's amount read as a decimal, with a flag for unreadable amounts."""
    return O.parse_order(_orders(spark, tables_dir, "msg_offset", "id", "total_amount"))


def mask_phone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consignee phones masked to four characters and seven asterisks."""
    return O.masked_phones(_orders(spark, tables_dir, "msg_offset", "consignee_tel"))


def split_create_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Creation date and hour of each message, with a validity flag."""
    return O.split_create_times(_orders(spark, tables_dir, "msg_offset", "create_time"))


def order_amount_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean orders and gross amount per creation day."""
    return O.amount_by_day(_clean(spark, tables_dir))


def order_amount_by_day_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean orders and gross amount per creation day and hour."""
    return O.amount_by_day_hour(_clean(spark, tables_dir))


def order_status_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean orders and amount per day and current status."""
    return O.amount_by_status(_clean(spark, tables_dir, "order_status"))


def order_amount_by_province_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean orders and amount per day and province, with names."""
    province = read_table(spark, tables_dir, "province", ["id", "name"])
    return O.amount_by_province_day(_clean(spark, tables_dir, "province_id"), province)


def province_sales_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every province with its orders and amount over all days."""
    province = read_table(spark, tables_dir, "province", ["id", "name"])
    return O.province_sales(_clean(spark, tables_dir, "province_id"), province)


def repeat_buyers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts with two or more clean orders."""
    return O.repeat_buyers(_clean(spark, tables_dir, "user_id"))


def order_replay_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders delivered more than once and whether their status changed."""
    return O.replay_report(_orders(spark, tables_dir, "id", "msg_offset", "order_status"))


def late_order_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per creation day, messages arriving behind newer ones already received."""
    return O.late_order_report(_orders(spark, tables_dir, "msg_offset", "create_time"))


def approx_order_amount_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, p90 and p99 order amount per creation day."""
    return O.amount_quantiles(_clean(spark, tables_dir))


def orders_per_active_device(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day: active devices, clean orders and orders per active device."""
    dau = A.dau_by_day(read_table(spark, tables_dir, "app_starts", ["mid", "ts"])).withColumnRenamed("log_date", "day")
    orders = _clean(spark, tables_dir).groupBy(F.col("create_date").alias("day")).agg(F.count("*").alias("orders"))
    both = dau.join(orders, "day", "full")
    return both.select(
        "day",
        F.coalesce("dau", F.lit(0)).cast("long").alias("dau"),
        F.coalesce("orders", F.lit(0)).cast("long").alias("orders"),
        F.when(F.coalesce("dau", F.lit(0)) > 0, F.coalesce("orders", F.lit(0)) / F.col("dau")).cast("double").alias("ratio"),
    )


def net_order_amount_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per creation day, gross and net of cancelled and deleted orders."""
    messages = _orders(spark, tables_dir, "id", "msg_offset", "create_time", "total_amount", "order_status")
    return O.net_amount_by_day(messages, read_table(spark, tables_dir, "order_changes"))


def order_status_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every status of every order, from when until when."""
    messages = _orders(spark, tables_dir, "id", "msg_offset", "create_time", "order_status")
    return O.status_history(messages, read_table(spark, tables_dir, "order_changes"))


def order_amount_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders and amount per day and channel of the buyer's last app start before the order."""
    starts = read_table(spark, tables_dir, "app_starts", ["uid", "ch", "ts"])
    return O.amount_by_channel(_clean(spark, tables_dir, "user_id"), starts)
