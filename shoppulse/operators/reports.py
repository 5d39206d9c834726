"""Dashboard reports: day tiles and the hourly today/yesterday series.

The reports take the first-start rows and clean orders (from raw tables or
the stored tables) and filter by day on raw time columns, so that Parquet
skips the other days. Bad arguments raise ValueError.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoppulse.functions.time import (
    DAY_MS,
    day_start_ms,
    epoch_ms_to_date,
    epoch_ms_to_hour,
    in_days_ms,
    parse_day,
    shift_day,
)

METRICS = ("dau", "order_amount")
VALUE_TYPE = "decimal(38,2)"

# Tile ids and English labels of the day totals.
TILES = [("dau", "Daily active devices"), ("new_mid", "New devices"), ("order_amount", "Gross order amount")]


def realtime_total(starts: DataFrame, clean: DataFrame, day: str) -> DataFrame:
    """Three tiles for a day: active devices, new devices and gross order amount.

    new_mid counts devices active on the day whose earliest start ever falls
    on it. An empty day gives 0, 0 and NULL.
    """
    parse_day(day)
    first_ever = (
        starts.where(F.col("ts") < F.lit(day_start_ms(day) + DAY_MS))
        .select("mid", "ts")
        .groupBy("mid")
        .agg(F.min("ts").alias("first_ts"), F.max(in_days_ms("ts", day, day).cast("int")).alias("on_day"))
    )
    devices = first_ever.agg(
        F.sum("on_day").alias("dau"),
        F.sum((in_days_ms("first_ts", day, day)).cast("int")).alias("new_mid"),
    )
    revenue = clean.where(F.col("create_date") == day).agg(F.sum("amount").alias("order_amount"))
    tiles = devices.unionByName(
        revenue.select(F.lit(None).cast("long").alias("dau"), F.lit(None).cast("long").alias("new_mid"),
                       F.col("order_amount")),
        allowMissingColumns=True,
    )
    one = tiles.agg(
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


def hour_axis(spark: SparkSession) -> DataFrame:
    """The 24 zero-padded hours '00'..'23'."""
    return spark.range(24).select(F.lpad(F.col("id").cast("string"), 2, "0").alias("hour"))


def realtime_hour(spark: SparkSession, starts: DataFrame, clean: DataFrame, metric: str, day: str) -> DataFrame:
    """Hourly series of a day and the day before on a full 24-hour axis, zeros for gaps.

    Both days come from one scan: the filter keeps the two days, one grouping
    by hour sums them into today and yesterday.
    """
    if metric not in METRICS:
        raise ValueError(f"metric must be one of {METRICS}, got {metric!r}")
    parse_day(day)
    prev = shift_day(day, -1)
    if metric == "dau":
        firsts = (
            starts.where(in_days_ms("ts", prev, day))
            .select("mid", "ts")
            .groupBy(epoch_ms_to_date("ts").alias("d"), "mid")
            .agg(F.min("ts").alias("ts"))
        )
        per_hour = firsts.groupBy(epoch_ms_to_hour("ts").alias("hour")).agg(
            F.sum((F.col("d") == day).cast("long")).alias("today"),
            F.sum((F.col("d") == prev).cast("long")).alias("yesterday"),
        )
    else:
        two = clean.where(F.col("create_date").isin(day, prev))
        per_hour = two.groupBy(F.col("create_hour").alias("hour")).agg(
            F.sum(F.when(F.col("create_date") == day, F.col("amount"))).alias("today"),
            F.sum(F.when(F.col("create_date") == prev, F.col("amount"))).alias("yesterday"),
        )
    return hour_axis(spark).join(per_hour, "hour", "left").select(
        "hour",
        F.coalesce(F.col("today").cast(VALUE_TYPE), F.lit(0).cast(VALUE_TYPE)).alias("today"),
        F.coalesce(F.col("yesterday").cast(VALUE_TYPE), F.lit(0).cast(VALUE_TYPE)).alias("yesterday"),
    )


def hour_series_json(series: DataFrame) -> DataFrame:
    """One row, column json: {"today": {HH: v}, "yesterday": {HH: v}} with non-empty hours only."""
    def sparse(c):
        return F.map_from_entries(
            F.array_sort(F.collect_list(F.when(F.col(c) != 0, F.struct(F.col("hour"), F.col(c).cast("double")))))
        )

    return series.agg(F.to_json(F.struct(sparse("today").alias("today"), sparse("yesterday").alias("yesterday"))).alias("json"))


def tiles_json(tiles: DataFrame) -> DataFrame:
    """One row, column json: the tiles as a JSON array of {id, name, value}."""
    return tiles.agg(
        F.to_json(F.array_sort(F.collect_list(F.struct("id", "name", F.col("value").cast("double").alias("value"))))).alias("json")
    )
