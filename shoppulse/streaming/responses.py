"""The JSON answers that the dashboard polls for, served from stored tables.

Two jobs keep three tables: first starts per device and day, orders, and the
first day of every device. Late starts can move a first day back, as the
earliest day of a device counts. An answer reads the partitions of its day
and of the day before; only the count of new devices reads the table of first
days, which has one short row per device.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoppulse.functions.time import epoch_ms_to_date, parse_day, shift_day
from shoppulse.operators.orders import SUM_TYPE
from shoppulse.sources.keyed_table import KeyedTable
from shoppulse.streaming import dau, orders
from shoppulse.streaming.runner import start

REPORTS = ("total", "hour_dau", "hour_order_amount")
#: Names of the tiles, as the dashboard shows them.
TILE_NAMES = {"dau": "新增日活", "new_mid": "新增设备", "order_amount": "新增交易额"}
BUCKETS = 16


def first_days(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, path, "mid string, first_day string, bucket int", ["mid"], "bucket", order=["first_day"])


class Responses:
    """The tables under root, the jobs that keep them, and the answers from them."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.devices, self.first_days = f"{self.root}/devices", f"{self.root}/first_days"

    def store_devices(self, starts: DataFrame, available_now: bool = True):
        def handle(batch: DataFrame, number: int) -> None:
            batch = batch.persist()
            try:
                dau.merge_first_starts(self.spark, batch, self.devices, number)
                days = batch.groupBy("mid").agg(epoch_ms_to_date(F.min("ts")).alias("first_day"))
                bucket = F.pmod(F.xxhash64("mid"), F.lit(BUCKETS)).cast("int").alias("bucket")
                first_days(self.spark, self.first_days).append(days.select("*", bucket), number)
            finally:
                batch.unpersist()

        return start(starts, handle, f"{self.root}/_devices", available_now)

    def store_orders(self, messages: DataFrame, available_now: bool = True):
        return orders.run(self.spark, messages, f"{self.root}/orders", available_now)

    def answers(self, days: list[str] | None = None) -> DataFrame:
        """day, report and body (JSON) for every day with devices or orders, or for the given days alone."""
        near = None if days is None else sorted({d for day in days for d in (parse_day(day).isoformat(), shift_day(day, -1))})
        devices = dau.read_dau_table(self.spark, self.devices, near).groupBy("log_date", "log_hour").agg(F.count("*").alias("value"))
        stored = orders.read_hourly(self.spark, f"{self.root}/orders", near)
        new = first_days(self.spark, self.first_days).read()
        if near is not None:
            new = new.where(F.col("first_day").isin(near))

        def by_day(rows: DataFrame, day: str, hour: str, value: str, name: str) -> DataFrame:
            entry = F.when(F.col(value).isNotNull(), F.struct(hour, value))
            return rows.groupBy(F.col(day).alias("day")).agg(
                F.sum(value).alias(name), F.map_from_entries(F.sort_array(F.collect_list(entry))).alias(f"{name}_hours")
            )

        table = by_day(devices, "log_date", "log_hour", "value", "dau").join(
            by_day(stored, "create_date", "create_hour", "amount", "amount"), "day", "full"
        ).join(new.groupBy(F.col("first_day").alias("day")).agg(F.count("*").alias("new_mid")), "day", "left")
        before = table.select(
            F.date_add("day", 1).cast("string").alias("day"), F.col("dau_hours").alias("dau_before"), F.col("amount_hours").alias("amount_before")
        )
        table = table.join(before, "day", "left")
        if days is not None:
            table = table.where(F.col("day").isin(days))

        def tile(name: str, value) -> F.Column:
            return F.to_json(F.struct(F.lit(name).alias("id"), F.lit(TILE_NAMES[name]).alias("name"), value.alias("value")), {"ignoreNullFields": "false"})

        none = F.lit(0)
        tiles = [tile("dau", F.coalesce("dau", none)), tile("new_mid", F.coalesce("new_mid", none)), tile("order_amount", F.col("amount").cast(SUM_TYPE))]

        def series(name: str, kind: str) -> F.Column:
            empty = F.create_map().cast(f"map<string,{kind}>")
            two = F.struct(F.coalesce(f"{name}_hours", empty).alias("today"), F.coalesce(f"{name}_before", empty).alias("yesterday"))
            return F.to_json(two)

        bodies = [F.concat(F.lit("["), F.concat_ws(",", *tiles), F.lit("]")), series("dau", "bigint"), series("amount", SUM_TYPE)]
        reports = F.array(*[F.struct(F.lit(r).alias("report"), b.alias("body")) for r, b in zip(REPORTS, bodies)])
        return table.select("day", F.inline(reports))

    def answer(self, report: str, day: str | None = None) -> DataFrame:
        """One answer, for today (UTC) if no day is given. Unknown reports and days that can't be read raise ValueError."""
        if report not in REPORTS:
            raise ValueError(f"report must be one of {REPORTS}, got {report!r}")
        day = day if day is not None else dt.datetime.now(dt.timezone.utc).date().isoformat()
        return self.answers([day]).where(F.col("report") == report)
