"""Queries over the user action logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoppulse.operators import actions as X
from shoppulse.operators.orders import clean_orders
from shoppulse.sources.tables import read_table


def _actions(spark: SparkSession, tables_dir: str, *cols) -> DataFrame:
    return read_table(spark, tables_dir, "app_actions", list(cols) or None)


def action_mix_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Action rows and devices per day and action type."""
    return X.action_mix(_actions(spark, tables_dir, "mid", "evid", "ts"))


def page_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Moves from each page to the next, with shares."""
    return X.page_transitions(_actions(spark, tables_dir, "mid", "pgid", "npgid"))


def top_coupon_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, the ten most-couponed items."""
    return X.top_coupon_items(_actions(spark, tables_dir, "mid", "evid", "itemid", "ts"))


def accounts_per_device_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Devices that used three or more accounts on a day."""
    return X.accounts_per_device_day(_actions(spark, tables_dir, "mid", "uid", "evid", "ts"))


def device_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Action sessions per device split by 30 minutes of inactivity."""
    return X.device_sessions(_actions(spark, tables_dir, "mid", "uid", "ts"))


def hot_device_share_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, the busiest device and its share of all actions."""
    return X.busiest_device_share(_actions(spark, tables_dir, "mid", "ts"))


def purchase_funnel_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, accounts that viewed an item, then put one in the cart, then ordered."""
    orders = read_table(spark, tables_dir, "order_info", ["id", "msg_offset", "create_time", "total_amount", "user_id"])
    return X.purchase_funnel(read_table(spark, tables_dir, "app_actions", ["uid", "evid", "ts"]), clean_orders(orders, ["user_id"]))
