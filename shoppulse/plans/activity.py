"""Daily active device queries over the app start logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoppulse.operators import activity as A
from shoppulse.sources.tables import read_table


def _starts(spark: SparkSession, tables_dir: str, *cols) -> DataFrame:
    return read_table(spark, tables_dir, "app_starts", list(cols) or None)


def dau_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct active devices per UTC day."""
    return A.dau_by_day(_starts(spark, tables_dir, "mid", "ts"))


def dau_by_day_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active devices per day by the hour of their first start."""
    return A.dau_by_day_hour(_starts(spark, tables_dir, "mid", "ts"))


def dau_hour_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, the sparse hour -> first-start device count map."""
    return A.dau_hour_map(_starts(spark, tables_dir, "mid", "ts"))


def dau_by_dimension(spark: SparkSession, tables_dir: str, dimension: str = "area") -> DataFrame:
    """Active devices per day by a dimension of their first start."""
    return A.dau_by_dimension(_starts(spark, tables_dir, "mid", "ts", dimension), dimension)


def seen_device_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (log_date, mid): the dedup state of the daily active count."""
    return A.seen_devices(_starts(spark, tables_dir, "mid", "ts"))


def new_devices_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Devices first ever seen on each day."""
    return A.new_devices_by_day(_starts(spark, tables_dir, "mid", "ts"))


def new_devices_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New devices per first day and acquisition channel."""
    return A.new_devices_by_channel(_starts(spark, tables_dir, "mid", "ts", "ch"))


def device_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day-1 and day-7 return of each day's new devices."""
    return A.device_retention(_starts(spark, tables_dir, "mid", "ts"))


def rolling_active_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active devices per day over 1, 7 and 28 trailing days."""
    return A.rolling_active_devices(_starts(spark, tables_dir, "mid", "ts"))


def approx_dau(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated daily active devices per day and area."""
    return A.approx_dau(_starts(spark, tables_dir, "mid", "ts", "area"))


def hourly_dau_anomaly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours whose first-start counts deviate from the previous seven days."""
    return A.hourly_dau_anomaly(_starts(spark, tables_dir, "mid", "ts"))


def dau_by_channel_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active devices per day by the acquisition channel of their first start."""
    return A.dau_by_first_channel(_starts(spark, tables_dir, "mid", "ts", "ch"))
