"""Session stream: device sessions kept exact as actions arrive in any order.

Actions are appended to a store partitioned by day. For each device in a
micro-batch, the new rows can only touch sessions that overlap their time
range widened by the gap; those sessions and the new rows span an extent
outside of which nothing changes (other sessions stay more than a gap away).
The sessions of that extent are recomputed from the stored rows and replace
the old ones, so the table always equals sessionizing all rows seen so far.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoppulse.functions.time import DAY_MS, epoch_ms_to_date
from shoppulse.operators.actions import device_sessions
from shoppulse.session import path_exists
from shoppulse.sources.sinks import replace_keys
from shoppulse.streaming.runner import partition_text, read_stored, start, write_with_batch

GAP_MS = 1_800_000
_EPOCH = dt.date(1970, 1, 1)

STORE_SCHEMA = T.StructType(
    [
        T.StructField("mid", T.StringType()),
        T.StructField("ts", T.LongType()),
        T.StructField("uid", T.StringType()),
        T.StructField("day", T.StringType()),
        T.StructField("batch_id", T.LongType()),
    ]
)


@dataclass
class SessionPaths:
    root: str

    @property
    def store(self):
        return f"{self.root}/actions"

    @property
    def sessions(self):
        return f"{self.root}/sessions"

    @property
    def checkpoint(self):
        return f"{self.root}/_checkpoint"


def process_batch(spark: SparkSession, batch: DataFrame, batch_id: int, paths: SessionPaths, gap_ms: int = GAP_MS) -> None:
    rows = batch.select("mid", "ts", "uid").withColumn("day", epoch_ms_to_date("ts")).persist()
    try:
        if not rows.limit(1).count():
            return
        write_with_batch(rows, paths.store, batch_id, "day")
        span = rows.groupBy("mid").agg(F.min("ts").alias("lo"), F.max("ts").alias("hi"))
        if path_exists(spark, paths.sessions):
            old = partition_text(spark.read.parquet(paths.sessions), "start_day")
            touched = old.join(span, "mid").where(
                (F.col("session_end") >= F.col("lo") - gap_ms) & (F.col("session_start") <= F.col("hi") + gap_ms)
            ).select("mid", "session_start", "session_end", "start_day").persist()
            extent = span.join(
                touched.groupBy("mid").agg(F.min("session_start").alias("s0"), F.max("session_end").alias("s1")),
                "mid",
                "left",
            ).select("mid", F.least("lo", "s0").alias("lo"), F.greatest("hi", "s1").alias("hi"))
        else:
            touched = None
            extent = span
        extent = extent.persist()
        lo, hi = extent.agg(F.min("lo"), F.max("hi")).first()
        day_list = [(_EPOCH + dt.timedelta(days=d)).isoformat() for d in range(lo // DAY_MS, hi // DAY_MS + 1)]
        stored = spark.read.schema(STORE_SCHEMA).parquet(paths.store).where(F.col("day").isin(day_list))
        inside = stored.join(extent, "mid").where((F.col("ts") >= F.col("lo")) & (F.col("ts") <= F.col("hi")))
        fresh = device_sessions(inside.select("mid", "ts", "uid"), gap_ms).withColumn(
            "start_day", epoch_ms_to_date("session_start")
        )
        replaced = (
            touched.select("mid", "session_start", "start_day")
            if touched is not None
            else fresh.select("mid", "session_start", "start_day").limit(0)
        )
        replace_keys(
            spark, replaced, fresh, paths.sessions, ["mid", "session_start"], "start_day", staging_key=f"batch_{int(batch_id)}"
        )
        extent.unpersist()
        if touched is not None:
            touched.unpersist()
    finally:
        rows.unpersist()


def run(spark: SparkSession, actions_stream: DataFrame, root: str, available_now: bool = True):
    paths = SessionPaths(root)
    return start(actions_stream, lambda df, bid: process_batch(spark, df, bid, paths), paths.checkpoint, available_now)


def read_sessions(spark: SparkSession, root: str) -> DataFrame:
    schema = "mid string, session_start long, session_end long, actions long, accounts long"
    return read_stored(spark, SessionPaths(root).sessions, schema)


