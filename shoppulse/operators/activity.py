"""Daily active devices: first starts, seen sets, new devices, retention, rolling counts.

A device (mid, compared exactly) is active on a UTC day when it has a start
whose ts (epoch ms) falls on that day. Its first start of the day decides the
hour it is counted in. Everything here groups on (day, mid) or mid with
partial aggregation, so a device that restarts all day long is combined
map-side instead of landing whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoppulse.functions.text import normalize_value
from shoppulse.functions.time import epoch_ms_to_date, epoch_ms_to_days, epoch_ms_to_hour
from shoppulse.sources.sinks import keep_one_per_key

# Fields of a start after ts, in the order that breaks ties between equal times.
START_TIE_FIELDS = ["uid", "os", "appid", "area", "ch", "type", "vs"]


def first_starts(starts: DataFrame) -> DataFrame:
    """One row per (log_date, mid): the start with the smallest ts.

    Ties go to the smallest (uid, os, appid, area, ch, type, vs), nulls first.
    Values are kept as given; type is renamed log_type.
    """
    df = starts.select("mid", "ts", *START_TIE_FIELDS).withColumn("log_date", epoch_ms_to_date("ts"))
    first = keep_one_per_key(df, ["log_date", "mid"], ["ts", *START_TIE_FIELDS])
    return first.select(
        "log_date",
        epoch_ms_to_hour("ts").alias("log_hour"),
        "mid", "uid", "os", "appid", "area", "ch",
        F.col("type").alias("log_type"),
        "vs", "ts",
    )


def first_start_times(starts: DataFrame) -> DataFrame:
    """(log_date, mid, ts, log_hour) of each device's earliest start per day."""
    first = (
        starts.select("mid", "ts")
        .groupBy(epoch_ms_to_date("ts").alias("log_date"), "mid")
        .agg(F.min("ts").alias("ts"))
    )
    return first.withColumn("log_hour", epoch_ms_to_hour("ts"))


def seen_devices(starts: DataFrame) -> DataFrame:
    """Distinct (log_date, mid): the per-day seen set behind daily dedup."""
    return starts.select(epoch_ms_to_date("ts").alias("log_date"), "mid").distinct()


def drop_seen_devices(batch: DataFrame, seen: DataFrame) -> DataFrame:
    """Starts of devices not yet seen that day (left anti join on (log_date, mid)).

    The join strategy is left to Spark: the seen set is broadcast only when its
    measured size allows it.
    """
    return batch.join(seen.select("log_date", "mid").distinct(), ["log_date", "mid"], "left_anti")


def dau_by_day(starts: DataFrame) -> DataFrame:
    return (
        starts.select(epoch_ms_to_date("ts").alias("log_date"), "mid")
        .groupBy("log_date")
        .agg(F.count_distinct("mid").alias("dau"))
    )


def dau_by_day_hour(starts: DataFrame) -> DataFrame:
    """Devices per day by the hour of their first start; hours add up to the day."""
    return first_start_times(starts).groupBy("log_date", "log_hour").agg(F.count("*").alias("dau"))


def dau_hour_map(starts: DataFrame) -> DataFrame:
    """Per day, a sparse map from 'HH' to devices first seen in that hour."""
    hourly = dau_by_day_hour(starts)
    return hourly.groupBy("log_date").agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("log_hour", "dau")))).alias("hours")
    )


def dau_by_dimension(starts: DataFrame, dimension: str = "area") -> DataFrame:
    """Devices per day by a dimension of their first start (trimmed, lower-cased).

    The first start is the smallest ts, ties by the smallest raw value, nulls first.
    """
    if dimension not in ("area", "os", "ch", "vs"):
        raise ValueError(f"dimension must be one of area, os, ch, vs; got {dimension!r}")
    first = (
        starts.select("mid", "ts", F.col(dimension).alias("raw"))
        .groupBy(epoch_ms_to_date("ts").alias("log_date"), "mid")
        .agg(F.min(F.struct("ts", "raw")).alias("first"))
    )
    return first.groupBy("log_date", normalize_value(F.col("first.raw")).alias("value")).agg(
        F.count("*").alias("dau")
    )


def new_devices_by_day(starts: DataFrame) -> DataFrame:
    """Devices whose first start ever falls on each day, late rows included."""
    first = starts.select("mid", "ts").groupBy("mid").agg(F.min("ts").alias("ts"))
    return first.groupBy(epoch_ms_to_date("ts").alias("log_date")).agg(F.count("*").alias("new_devices"))


def new_devices_by_channel(starts: DataFrame) -> DataFrame:
    """New devices per first day and channel of the first start (ties by smallest ch)."""
    first = starts.select("mid", "ts", "ch").groupBy("mid").agg(F.min(F.struct("ts", "ch")).alias("f"))
    return first.groupBy(
        epoch_ms_to_date(F.col("f.ts")).alias("first_date"),
        normalize_value(F.col("f.ch")).alias("channel"),
    ).agg(F.count("*").alias("new_devices"))


def active_days(starts: DataFrame) -> DataFrame:
    """Distinct (mid, day) with day as whole days since 1970-01-01."""
    return starts.select("mid", epoch_ms_to_days("ts").alias("day")).distinct()


def device_retention(starts: DataFrame) -> DataFrame:
    """Per first day: cohort size and how many return one and seven days later."""
    a = active_days(starts)
    a = a.withColumn("first_day", F.min("day").over(Window.partitionBy("mid")))
    per_device = a.groupBy("mid", "first_day").agg(
        F.max((F.col("day") == F.col("first_day") + 1).cast("int")).alias("d1"),
        F.max((F.col("day") == F.col("first_day") + 7).cast("int")).alias("d7"),
    )
    return per_device.groupBy(F.date_from_unix_date("first_day").cast("string").alias("first_date")).agg(
        F.count("*").alias("cohort"),
        F.sum("d1").cast("long").alias("day1"),
        F.sum("d7").cast("long").alias("day7"),
    )


def _day_grid(days: DataFrame, col: str = "day") -> DataFrame:
    """Every day from the first to the last in days (one generated row per day)."""
    return days.agg(F.min(col).alias("lo"), F.max(col).alias("hi")).select(
        F.explode(F.sequence("lo", "hi")).alias(col)
    )


def rolling_active_devices(starts: DataFrame, short_days: int = 7, long_days: int = 28) -> DataFrame:
    """Distinct active devices per day over the day itself and trailing windows.

    Each (mid, active day) covers the target days from that day until the
    window runs out or the device's next active day begins. These intervals
    do not overlap per device, so adding +1/-1 at their ends and a running sum
    over days counts distinct devices exactly, with no per-window re-scan.
    """
    a = active_days(starts)
    a = a.withColumn("next", F.lead("day").over(Window.partitionBy("mid").orderBy("day")))

    def stop(width):
        last = F.col("day") + (width - 1)
        return F.least(last, F.coalesce(F.col("next") - 1, last)) + 1

    events = a.select(
        F.explode(
            F.array(
                F.struct(F.col("day").alias("d"), F.lit(1).alias("a"), F.lit(1).alias("w"), F.lit(1).alias("m")),
                F.struct(stop(1).alias("d"), F.lit(-1).alias("a"), F.lit(0).alias("w"), F.lit(0).alias("m")),
                F.struct(stop(short_days).alias("d"), F.lit(0).alias("a"), F.lit(-1).alias("w"), F.lit(0).alias("m")),
                F.struct(stop(long_days).alias("d"), F.lit(0).alias("a"), F.lit(0).alias("w"), F.lit(-1).alias("m")),
            )
        ).alias("e")
    ).select("e.*")
    deltas = events.groupBy(F.col("d").alias("day")).agg(
        F.sum("a").alias("a"), F.sum("w").alias("w"), F.sum("m").alias("m")
    )
    grid = _day_grid(a)
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = grid.join(deltas, "day", "left").na.fill(0, ["a", "w", "m"])
    return filled.select(
        F.date_from_unix_date("day").cast("string").alias("log_date"),
        F.sum("a").over(running).cast("long").alias("dau"),
        F.sum("w").over(running).cast("long").alias("wau"),
        F.sum("m").over(running).cast("long").alias("mau"),
    )


def approx_dau(starts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct devices per day and area with HyperLogLog++ sketches."""
    return starts.groupBy(
        epoch_ms_to_date("ts").alias("log_date"), normalize_value("area").alias("area")
    ).agg(F.approx_count_distinct("mid", rsd=rsd).cast("double").alias("devices_estimate"))


def hourly_dau_anomaly(starts: DataFrame, history_days: int = 7, threshold: float = 3.0) -> DataFrame:
    """Flag (day, hour) counts of first starts far from the same hour on previous days.

    The grid covers every day from the first to the last with starts and all
    24 hours, so empty hours count as 0 in both the value and the baseline.
    """
    counts = (
        starts.select("mid", "ts")
        .groupBy(epoch_ms_to_days("ts").alias("day"), "mid")
        .agg(F.min("ts").alias("ts"))
        .groupBy("day", epoch_ms_to_hour("ts").alias("log_hour"))
        .agg(F.count("*").alias("dau"))
    )
    grid = _day_grid(counts).select(
        "day", F.explode(F.transform(F.sequence(F.lit(0), F.lit(23)), lambda h: F.lpad(h.cast("string"), 2, "0"))).alias("log_hour")
    )
    v = grid.join(counts, ["day", "log_hour"], "left").na.fill(0, ["dau"])
    prev = Window.partitionBy("log_hour").orderBy("day").rowsBetween(-history_days, -1)
    full = F.count("dau").over(prev) == history_days
    v = v.select(
        "day", "log_hour", "dau",
        F.when(full, F.avg("dau").over(prev)).alias("baseline"),
        F.when(full, F.stddev_pop("dau").over(prev)).alias("sd"),
    )
    z = F.when(F.col("sd").isNotNull() & (F.col("sd") != 0), (F.col("dau") - F.col("baseline")) / F.col("sd"))
    return v.select(
        F.date_from_unix_date("day").cast("string").alias("log_date"),
        "log_hour",
        F.col("dau").cast("long").alias("dau"),
        F.col("baseline").cast("double").alias("baseline"),
        z.cast("double").alias("z"),
        F.coalesce(F.abs(z) > threshold, F.lit(False)).alias("anomaly"),
    )


def dau_by_first_channel(starts: DataFrame) -> DataFrame:
    """Active devices per day by the channel of each device's first start ever.

    The first start is the smallest ts (ties by smallest ch, nulls first); the
    channel is trimmed and lower-cased. Device-days join one row per device, so
    a busy device adds at most one row per active day.
    """
    first = starts.select("mid", "ts", "ch").groupBy("mid").agg(F.min(F.struct("ts", "ch")).alias("f"))
    channel = first.select("mid", normalize_value(F.col("f.ch")).alias("channel"))
    active = starts.select(epoch_ms_to_date("ts").alias("log_date"), "mid").distinct()
    return active.join(channel, "mid").groupBy("log_date", "channel").agg(F.count("*").alias("dau"))
