"""Dashboard report queries: day tiles and the hourly comparison."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoppulse.operators import orders as O
from shoppulse.operators import reports as R
from shoppulse.sources.tables import read_table

DEFAULT_DAY = "2025-03-02"


def _inputs(spark: SparkSession, tables_dir: str):
    starts = read_table(spark, tables_dir, "app_starts", ["mid", "ts"])
    raw = read_table(spark, tables_dir, "order_info", ["id", "msg_offset", "create_time", "total_amount"])
    return starts, O.clean_orders(raw)


def realtime_total_report(spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Tiles for a day: active devices, new devices and gross order amount."""
    starts, clean = _inputs(spark, tables_dir)
    return R.realtime_total(starts, clean, day)


def realtime_hour_report(
    spark: SparkSession, tables_dir: str, metric: str = "order_amount", day: str = DEFAULT_DAY
) -> DataFrame:
    """Hourly series of a metric for a day and the day before, 24 rows."""
    starts, clean = _inputs(spark, tables_dir)
    return R.realtime_hour(spark, starts, clean, metric, day)


def realtime_hour_dau(spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Hourly active devices by first start for a day and the day before."""
    return realtime_hour_report(spark, tables_dir, "dau", day)
