"""User action logs: action mix, page moves, top coupon items, account screens, sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoppulse.functions.time import epoch_ms_to_date

COUPON = "coupon"
CLICK = "clickItem"


def action_mix(actions: DataFrame) -> DataFrame:
    """Rows and distinct devices per day and action, as recorded (NULL its own group)."""
    return actions.groupBy(epoch_ms_to_date("ts").alias("day"), "evid").agg(
        F.count("*").alias("actions"), F.count_distinct("mid").alias("devices")
    )


def page_transitions(actions: DataFrame) -> DataFrame:
    """Moves between pages with their share of all moves leaving the page."""
    moves = (
        actions.where(F.col("pgid").isNotNull() & F.col("npgid").isNotNull())
        .groupBy("pgid", "npgid")
        .agg(F.count("*").alias("moves"), F.count_distinct("mid").alias("devices"))
    )
    leaving = Window.partitionBy("pgid")
    return moves.withColumn("share", (F.col("moves") / F.sum("moves").over(leaving)).cast("double"))


def top_coupon_items(actions: DataFrame, k: int = 10) -> DataFrame:
    """Per day, the k items with the most coupon actions (ties by item id text)."""
    per = (
        actions.where((F.col("evid") == COUPON) & F.col("itemid").isNotNull())
        .groupBy(epoch_ms_to_date("ts").alias("day"), "itemid")
        .agg(F.count("*").alias("coupons"), F.count_distinct("mid").alias("devices"))
    )
    rank = F.row_number().over(Window.partitionBy("day").orderBy(F.desc("coupons"), F.asc("itemid")))
    return per.withColumn("rank", rank).where(F.col("rank") <= k).select(
        "day", F.col("rank").cast("int").alias("rank"), "itemid", "coupons", "devices"
    )


def accounts_per_device_day(actions: DataFrame, min_accounts: int = 3) -> DataFrame:
    """Device-days with at least min_accounts accounts, their coupon accounts and clicks."""
    per = actions.groupBy(epoch_ms_to_date("ts").alias("day"), "mid").agg(
        F.count_distinct("uid").alias("accounts"),
        F.count_distinct(F.when(F.col("evid") == COUPON, F.col("uid"))).alias("coupon_accounts"),
        F.count(F.when(F.col("evid") == CLICK, F.lit(1))).alias("clicks"),
    )
    return per.where(F.col("accounts") >= min_accounts)


def device_sessions(actions: DataFrame, gap_ms: int = 1_800_000, bucket_ms: int = 600_000) -> DataFrame:
    """Sessions per device, split where the gap to the previous action exceeds gap_ms.

    A device can hold a large share of all rows, so no step sorts a whole
    device in one task. Rows are cut into (mid, time slice) groups and
    shuffled once. Each slice's first row finds its predecessor through the
    previous slice's last time (from a small per-slice summary), session
    starts are marked and carried within the slice, and every slice reduces
    to a few partial sessions with their accounts. Partial sessions that open
    without a start of their own are attached to the last start of an earlier
    slice; only these small summaries are ordered per device.
    """
    rows = actions.select("mid", "ts", "uid").withColumn("bucket", F.floor(F.col("ts") / F.lit(bucket_ms)))
    by_mid = Window.partitionBy("mid").orderBy("bucket")
    slices = (
        rows.groupBy("mid", "bucket")
        .agg(F.max("ts").alias("last_ts"))
        .select("mid", "bucket", F.lag("last_ts").over(by_mid).alias("prev_last"))
    )

    in_slice = Window.partitionBy("mid", "bucket").orderBy("ts")
    marked = rows.join(slices, ["mid", "bucket"])
    prev_ts = F.coalesce(F.lag("ts").over(in_slice), F.col("prev_last"))
    starts = prev_ts.isNull() | ((F.col("ts") - prev_ts) > gap_ms)
    upto = in_slice.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    marked = marked.withColumn("local_start", F.max(F.when(starts, F.col("ts"))).over(upto))

    parts = marked.groupBy("mid", "bucket", "local_start").agg(
        F.count("*").alias("n"),
        F.max("ts").alias("last"),
        F.collect_set("uid").alias("uids"),
    )
    # The part without a start of its own sorts first in its slice (nulls first), so only
    # earlier slices precede it.
    earlier = Window.partitionBy("mid").orderBy("bucket", "local_start").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("session_start", F.coalesce(F.col("local_start"), F.max("local_start").over(earlier)))

    # One row per part carries its counts (position 0); the others carry one account each.
    members = parts.select(
        "mid", "session_start", "n", "last",
        F.posexplode(F.concat(F.array(F.lit(None).cast("string")), F.col("uids"))).alias("pos", "uid"),
    )
    out = members.groupBy("mid", "session_start").agg(
        F.max("last").alias("session_end"),
        F.sum(F.when(F.col("pos") == 0, F.col("n"))).alias("actions"),
        F.count_distinct("uid").alias("accounts"),
    )
    return out.select(
        "mid", "session_start", "session_end",
        F.col("actions").cast("long").alias("actions"),
        F.col("accounts").cast("long").alias("accounts"),
    )


def busiest_device_share(actions: DataFrame) -> DataFrame:
    """Per day: actions, devices, the busiest device (ties by smallest mid) and its share of actions.

    Counts per (day, device) are combined map-side; only one row per active
    device-day reaches the per-day ranking.
    """
    per = actions.groupBy(epoch_ms_to_date("ts").alias("day"), "mid").agg(F.count("*").alias("n"))
    day = Window.partitionBy("day")
    ranked = per.select(
        "day", "mid", "n",
        F.sum("n").over(day).alias("actions"),
        F.count("*").over(day).alias("devices"),
        F.row_number().over(day.orderBy(F.desc("n"), F.asc("mid"))).alias("rank"),
    )
    return ranked.where(F.col("rank") == 1).select(
        "day",
        F.col("actions").cast("long").alias("actions"),
        F.col("devices").cast("long").alias("devices"),
        F.col("mid").alias("top_mid"),
        F.col("n").alias("top_actions"),
        (F.col("n") / F.col("actions")).cast("double").alias("top_share"),
    )


def purchase_funnel(actions: DataFrame, clean: DataFrame) -> DataFrame:
    """Per day: accounts that were active, viewed an item, then filled the cart, and ordered that day.

    clean has clean orders with user_id and create_date.
    """
    seen = actions.groupBy(epoch_ms_to_date("ts").alias("day"), "uid").agg(
        F.min(F.when(F.col("evid") == "clickItem", F.col("ts"))).alias("viewed"),
        F.max(F.when(F.col("evid") == "addCart", F.col("ts"))).alias("carted"),
    )
    bought = clean.select(F.col("create_date").alias("day"), F.trim("user_id").alias("uid"), F.lit(True).alias("ordered")).distinct()
    # The last time an item went into the cart tells whether any did so after the first view.
    carted = F.col("carted") >= F.col("viewed")
    return seen.join(bought, ["day", "uid"], "left").groupBy("day").agg(
        F.count("uid").alias("active"),
        F.count(F.when(F.col("uid").isNotNull(), F.col("viewed"))).alias("viewed"),
        F.count(F.when(F.col("uid").isNotNull() & carted, True)).alias("carted"),
        F.count(F.when(carted, F.col("ordered"))).alias("ordered"),
    )
