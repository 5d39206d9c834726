"""Dashboard reads over the stored tables the streams maintain.

The DAU table holds one row per (log_date, mid) and the order table one row
per order id, both partitioned by day, so every report here filters on the
partition column and reads only the days it needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoppulse.functions.time import parse_day, shift_day
from shoppulse.operators.reports import TILES, VALUE_TYPE, hour_axis


def filter_by_day(df: DataFrame, day: str, day_col: str) -> DataFrame:
    """Rows of one day, by a bound parameter on the partition column."""
    parse_day(day)
    return df.where(F.col(day_col) == F.lit(day))


def dau_total(dau: DataFrame, day: str) -> DataFrame:
    """Devices active on the day: rows of its DAU partition; 0 for an empty day."""
    return filter_by_day(dau, day, "log_date").agg(F.count("*").alias("dau"))


def dau_by_hour(dau: DataFrame, day: str) -> DataFrame:
    return filter_by_day(dau, day, "log_date").groupBy("log_hour").agg(F.count("*").alias("dau"))


def order_amount_total(orders: DataFrame, day: str) -> DataFrame:
    """Gross amount of the day's orders, whatever their status; NULL for an empty day."""
    return filter_by_day(orders, day, "create_date").agg(F.sum("total_amount").cast(VALUE_TYPE).alias("order_amount"))


def order_amount_by_hour(orders: DataFrame, day: str) -> DataFrame:
    return filter_by_day(orders, day, "create_date").groupBy("create_hour").agg(
        F.sum("total_amount").cast(VALUE_TYPE).alias("order_amount")
    )


def realtime_total(dau: DataFrame, orders: DataFrame, day: str) -> DataFrame:
    """The three day tiles from the stored tables.

    New devices are the day's devices with no row on an earlier day; both
    sides of that anti join are partition-filtered.
    """
    today = filter_by_day(dau, day, "log_date").select("mid")
    earlier = dau.where(F.col("log_date") < F.lit(day)).select("mid")
    parts = (
        today.agg(F.count("*").alias("dau"))
        .unionByName(today.join(earlier, "mid", "left_anti").agg(F.count("*").alias("new_mid")), allowMissingColumns=True)
        .unionByName(order_amount_total(orders, day), allowMissingColumns=True)
    )
    one = parts.agg(
        F.coalesce(F.max("dau"), F.lit(0)).alias("dau"),
        F.coalesce(F.max("new_mid"), F.lit(0)).alias("new_mid"),
        F.max("order_amount").alias("order_amount"),
    )
    return one.select(
        F.explode(
            F.array(*[
                F.struct(F.lit(i).alias("id"), F.lit(label).alias("name"), F.col(i).cast(VALUE_TYPE).alias("value"))
                for i, label in TILES
            ])
        ).alias("t")
    ).select("t.*")


def realtime_hour(spark: SparkSession, dau: DataFrame, orders: DataFrame, metric: str, day: str) -> DataFrame:
    """Hourly series of the day and the day before from one partition-pruned scan."""
    parse_day(day)
    prev = shift_day(day, -1)
    if metric == "dau":
        rows = dau.where(F.col("log_date").isin(day, prev))
        per = rows.groupBy(F.col("log_hour").alias("hour")).agg(
            F.sum((F.col("log_date") == day).cast("long")).alias("today"),
            F.sum((F.col("log_date") == prev).cast("long")).alias("yesterday"),
        )
    elif metric == "order_amount":
        rows = orders.where(F.col("create_date").isin(day, prev))
        per = rows.groupBy(F.col("create_hour").alias("hour")).agg(
            F.sum(F.when(F.col("create_date") == day, F.col("total_amount"))).alias("today"),
            F.sum(F.when(F.col("create_date") == prev, F.col("total_amount"))).alias("yesterday"),
        )
    else:
        raise ValueError(f"metric must be 'dau' or 'order_amount', got {metric!r}")
    return hour_axis(spark).join(per, "hour", "left").select(
        "hour",
        F.coalesce(F.col("today").cast(VALUE_TYPE), F.lit(0).cast(VALUE_TYPE)).alias("today"),
        F.coalesce(F.col("yesterday").cast(VALUE_TYPE), F.lit(0).cast(VALUE_TYPE)).alias("yesterday"),
    )
