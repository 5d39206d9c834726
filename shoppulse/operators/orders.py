"""Orders: parsing, cleaning, the stored order row and revenue aggregates.

A clean order is an order message with a non-blank id and a creation time
that is exactly a real 'yyyy-MM-dd HH:mm:ss'; per id the message with the
highest topic offset wins, so replays count once. Amounts are read as
DECIMAL(16,2) and summed as DECIMAL(38,2), which keeps sums independent of
row order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoppulse.functions.text import mask_phone, parse_amount
from shoppulse.functions.time import (
    datetime_text_date,
    datetime_text_hour,
    datetime_text_to_epoch_ms,
    is_datetime_text,
)
from shoppulse.schemas import ORDER_FIELDS
from shoppulse.sources.sinks import keep_one_per_key

SUM_TYPE = "decimal(38,2)"
#: Order status of a cancelled order.
CANCELLED = "1003"


def has_key(df_id) -> F.Column:
    c = F.col(df_id) if isinstance(df_id, str) else df_id
    return F.coalesce(c.rlike(r"\S"), F.lit(False))


def is_clean_message(order_info: DataFrame) -> F.Column:
    return has_key("id") & is_datetime_text("create_time")


def current_changes(feed: DataFrame, database: str = "shopdb", table: str = "order_info") -> DataFrame:
    """Changed order rows of a change feed: feed_id, place in the entry, event_type, exec_ts, id and order_status. An entry delivered twice counts once."""
    wanted = (F.col("entry_type") == "ROWDATA") & (F.col("db_name") == database) & (F.col("table_name") == table)
    wanted &= F.col("event_type").isin("UPDATE", "DELETE")
    rows = feed.where(wanted).select("feed_id", "event_type", "exec_ts", F.posexplode("row_data").alias("place", "row"))
    row = F.col("row")
    changes = rows.select("feed_id", "place", "event_type", "exec_ts", row["id"].alias("id"), row["order_status"].alias("order_status"))
    return changes.dropDuplicates(["feed_id", "place"])


def net_amount_by_day(messages: DataFrame, feed: DataFrame) -> DataFrame:
    """Per creation day: orders, those cancelled or deleted at any time, and revenue with and without them."""
    said = messages.where(F.col("order_status") == CANCELLED).select("id")
    changed = current_changes(feed).where((F.col("event_type") == "DELETE") | (F.col("order_status") == CANCELLED)).select("id")
    cancelled = said.union(changed).distinct().withColumn("cancelled", F.lit(True))
    orders = clean_orders(messages).join(cancelled, "id", "left")
    lost, zero = F.col("cancelled").isNotNull(), F.lit(0)
    return orders.groupBy("create_date").agg(
        F.count("*").alias("orders"), F.count("cancelled").alias("cancelled_orders"),
        F.coalesce(F.sum("amount"), zero).cast(SUM_TYPE).alias("gross_amount"),
        F.coalesce(F.sum(F.when(~lost, F.col("amount"))), zero).cast(SUM_TYPE).alias("net_amount"),
    )


def status_history(messages: DataFrame, feed: DataFrame) -> DataFrame:
    """Every status of every order, from when until when.

    An order starts with the status of its first message. Changes without a
    status are left out; a deleted order has no status until it is changed
    again.
    """
    valid = messages.where(is_clean_message(messages)).select("id", "msg_offset", "create_time", "order_status")
    created = F.timestamp_millis(datetime_text_to_epoch_ms("create_time"))
    first = keep_one_per_key(valid, ["id"], ["msg_offset"]).select(
        "id", F.lit(None).cast("long").alias("feed_id"), F.lit(0).alias("place"), "order_status", created.alias("valid_from"), F.lit(True).alias("known")
    )
    changes = current_changes(feed).where((F.col("event_type") == "DELETE") | F.col("order_status").isNotNull()).select(
        "id", "feed_id", "place", F.when(F.col("event_type") == "UPDATE", F.col("order_status")).alias("order_status"),
        F.col("exec_ts").alias("valid_from"), F.lit(False).alias("known"),
    )
    # Changes to orders without a message go before the histories are sorted.
    events = first.unionByName(changes.join(first.select("id"), "id", "left_semi"))
    history = Window.partitionBy("id").orderBy(F.col("feed_id").asc_nulls_first(), "place")
    turns = events.withColumn("before", F.lag("order_status").over(history)).where(
        F.col("known") | ~F.col("order_status").eqNullSafe(F.col("before"))
    ).withColumn("valid_to", F.lead("valid_from").over(history))
    periods = turns.where(F.col("order_status").isNotNull())
    return periods.select("id", F.row_number().over(history).cast("long").alias("version"), "order_status", "valid_from", "valid_to")


def parse_order(order_info: DataFrame) -> DataFrame:
    """Each message's amount as a decimal; quoted numbers are never lost."""
    amount = parse_amount("total_amount")
    return order_info.select("msg_offset", "id", amount.alias("total_amount"), amount.isNotNull().alias("amount_ok"))


def masked_phones(order_info: DataFrame) -> DataFrame:
    return order_info.select("msg_offset", mask_phone("consignee_tel").alias("masked_tel"))


def split_create_times(order_info: DataFrame) -> DataFrame:
    return order_info.select(
        "msg_offset",
        datetime_text_date("create_time").alias("create_date"),
        datetime_text_hour("create_time").alias("create_hour"),
        is_datetime_text("create_time").alias("valid"),
    )


def messages_of_day(order_info: DataFrame, day: str) -> DataFrame:
    """All messages of the orders that have one created on a day.

    An order's last message may name another day, so all of its messages stay;
    those of orders that never touched the day need not be sorted out.
    """
    ids = order_info.where(F.col("create_time").startswith(day)).select("id").distinct()
    return order_info.join(ids, "id", "left_semi")


def clean_orders(order_info: DataFrame, columns=()) -> DataFrame:
    """Clean orders with create_date, create_hour and amount.

    columns lists the extra message fields to carry; only those are shuffled.
    """
    extra = [c for c in columns if c not in ("id", "msg_offset", "create_time", "total_amount")]
    valid = order_info.where(is_clean_message(order_info)).select(
        "id", "msg_offset", "create_time", "total_amount", *extra
    )
    latest = keep_one_per_key(valid, ["id"], ["msg_offset"], latest=True)
    return latest.select(
        *latest.columns,
        F.substring("create_time", 1, 10).alias("create_date"),
        F.substring("create_time", 12, 2).alias("create_hour"),
        parse_amount("total_amount").alias("amount"),
    )


def order_rows(order_info: DataFrame, *more: str) -> DataFrame:
    """Messages shaped as stored order rows: phone masked, amount decimal, date and hour.

    Call on messages that passed is_clean_message; msg_offset is kept so that
    a later merge can let the highest offset win. more names columns to keep.
    """
    out = []
    for c in ORDER_FIELDS:
        if c == "consignee_tel":
            out.append(mask_phone(c).alias(c))
        elif c == "total_amount":
            out.append(parse_amount(c).alias(c))
        else:
            out.append(F.col(c))
    return order_info.select(
        *out,
        F.substring("create_time", 1, 10).alias("create_date"),
        F.substring("create_time", 12, 2).alias("create_hour"),
        "msg_offset",
        *more,
    )


def split_rejects(order_info: DataFrame):
    """(accepted, rejected) messages: rejected rows have a blank id or a bad creation time."""
    ok = is_clean_message(order_info)
    return order_info.where(ok), order_info.where(~ok)


def order_table(order_info: DataFrame) -> DataFrame:
    """The stored order table computed in one pass: one row per id, highest offset."""
    accepted, _ = split_rejects(order_info)
    return keep_one_per_key(order_rows(accepted), ["id"], ["msg_offset"], latest=True)


def _amount_aggs():
    return [F.count("*").alias("orders"), F.sum("amount").cast(SUM_TYPE).alias("amount")]


def amount_by_day(clean: DataFrame) -> DataFrame:
    return clean.groupBy("create_date").agg(*_amount_aggs())


def amount_by_day_hour(clean: DataFrame) -> DataFrame:
    return clean.groupBy("create_date", "create_hour").agg(*_amount_aggs())


def amount_by_status(clean: DataFrame) -> DataFrame:
    return clean.groupBy("create_date", "order_status").agg(*_amount_aggs())


def amount_by_province_day(clean: DataFrame, province: DataFrame) -> DataFrame:
    """Orders and amount per day and trimmed province id, named from the province table."""
    per = clean.groupBy("create_date", F.trim("province_id").alias("province_id")).agg(*_amount_aggs())
    names = province.select(F.col("id").cast("string").alias("province_id"), "name")
    return per.join(names, "province_id", "left").select("create_date", "province_id", "name", "orders", "amount")


def province_sales(clean: DataFrame, province: DataFrame) -> DataFrame:
    """Every province with its clean orders and amount over all days, zero where none."""
    per = clean.groupBy(F.trim("province_id").alias("key")).agg(
        F.count("*").alias("order_count"), F.sum("amount").alias("order_amount")
    )
    p = province.select(F.col("id").alias("province_id"), "name", F.col("id").cast("string").alias("key"))
    return p.join(per, "key", "left").select(
        "province_id",
        "name",
        F.coalesce("order_count", F.lit(0)).cast("long").alias("order_count"),
        F.coalesce("order_amount", F.lit(0)).cast(SUM_TYPE).alias("order_amount"),
    )


def repeat_buyers(clean: DataFrame, min_orders: int = 2) -> DataFrame:
    per = clean.groupBy(F.trim("user_id").alias("user_id")).agg(
        F.count("*").alias("orders"),
        F.min("create_date").alias("first_date"),
        F.max("create_date").alias("last_date"),
        F.sum("amount").cast(SUM_TYPE).alias("amount"),
    )
    return per.where(F.col("orders") >= min_orders)


def replay_report(order_info: DataFrame) -> DataFrame:
    """Ids delivered two or more times, with whether their status changed.

    A status change means more than one distinct status, NULL counting as a
    value: two distinct non-null statuses, or a null next to a non-null one.
    """
    per = order_info.where(F.col("id").isNotNull()).groupBy("id").agg(
        F.count("*").alias("messages"),
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
        F.max_by("order_status", "msg_offset").alias("last_status"),
        F.min("order_status").alias("lo"),
        F.max("order_status").alias("hi"),
        F.count("order_status").alias("filled"),
    )
    changed = (F.col("lo") != F.col("hi")) | ((F.col("filled") > 0) & (F.col("filled") < F.col("messages")))
    return per.where(F.col("messages") >= 2).select(
        "id", "messages", "first_offset", "last_offset", "last_status", F.coalesce(changed, F.lit(False)).alias("status_changed")
    )


def last_channels(clean: DataFrame, starts: DataFrame, span_ms: int = 3_600_000) -> DataFrame:
    """create_date, amount and channel of clean orders: the channel of the buyer's last app start up to the order.

    Of starts at the same time the smallest channel counts; without a start
    the channel is null. A busy account's time is cut into spans that are
    searched apart, and only the last start of each span is carried on.
    """
    start = F.struct((-F.col("ts")).alias("back"), F.lower(F.trim("ch")).alias("channel"))
    started = starts.where(has_key("ch") & F.col("uid").isNotNull()).select(F.col("uid").alias("buyer"), F.col("ts").alias("at"), start.alias("start"))
    placed = clean.select(
        F.trim("user_id").alias("buyer"), datetime_text_to_epoch_ms("create_time").alias("at"), "create_date", "amount"
    )
    events = started.unionByName(placed, allowMissingColumns=True).withColumn("span", F.floor(F.col("at") / span_ms))
    # The smallest start is the latest one. Starts at the time of an order are in its frame.
    inside = F.min("start").over(Window.partitionBy("buyer", "span").orderBy("at"))
    orders = events.select("buyer", "span", "create_date", "amount", inside.alias("inside")).where(F.col("create_date").isNotNull())
    spans = events.groupBy("buyer", "span").agg(F.min("start").alias("last"))
    earlier = Window.partitionBy("buyer").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    carried = spans.select("buyer", "span", F.min("last").over(earlier).alias("carried"))
    return orders.join(carried, ["buyer", "span"], "left").select(
        "create_date", "amount", F.coalesce("inside", "carried")["channel"].alias("channel")
    )


def amount_by_channel(clean: DataFrame, starts: DataFrame) -> DataFrame:
    return last_channels(clean, starts).groupBy("create_date", "channel").agg(*_amount_aggs())


def amount_quantiles(clean: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 amount per day; each is one of the day's amounts."""
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    per = clean.where(F.col("amount").isNotNull()).groupBy("create_date").agg(q.alias("q"))
    return per.select(
        "create_date",
        F.col("q")[0].cast("decimal(16,2)").alias("p50"),
        F.col("q")[1].cast("decimal(16,2)").alias("p90"),
        F.col("q")[2].cast("decimal(16,2)").alias("p99"),
    )


def prior_running_max(df: DataFrame, order_col: str, value_col: str, block_width: int) -> DataFrame:
    """Add prior_max: the largest value_col among rows with a smaller order_col.

    A global running maximum would put every row in one task. Instead rows are
    cut into blocks of order_col, each block's maximum is carried forward
    across the (few) block summaries, and the in-block running maximum is
    taken per block in parallel.
    """
    width = max(1, int(block_width))
    blocked = df.withColumn("_block", F.floor(F.col(order_col) / F.lit(width)).cast("long"))
    summary = blocked.groupBy("_block").agg(F.max(value_col).alias("_block_max"))
    carried = summary.select(
        "_block",
        F.max("_block_max").over(Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)).alias("_before"),
    )
    in_block = Window.partitionBy("_block").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    out = blocked.join(carried, "_block").withColumn("_inside", F.max(value_col).over(in_block))
    return out.withColumn("prior_max", F.greatest("_before", "_inside")).drop("_block", "_before", "_inside")


def late_order_report(order_info: DataFrame, lateness_ms: int = 600_000, rows_per_block: int = 1_000_000) -> DataFrame:
    """Per creation day: messages, late ones and the largest lag behind earlier arrivals.

    Arrival order is msg_offset. A message is late when its creation time is
    more than lateness_ms before the latest creation time already received.
    """
    rows = order_info.where(is_datetime_text("create_time")).select(
        "msg_offset",
        F.substring("create_time", 1, 10).alias("create_date"),
        datetime_text_to_epoch_ms("create_time").alias("t"),
    )
    stats = rows.agg(F.min("msg_offset"), F.max("msg_offset"), F.count("*")).first()
    lo, hi, n = stats[0], stats[1], stats[2]
    if not n:
        width = 1
    else:
        blocks = max(1, -(-n // rows_per_block))
        width = max(1, -(-(hi - lo + 1) // blocks))
    with_prior = prior_running_max(rows, "msg_offset", "t", width)
    lag = F.col("prior_max") - F.col("t")
    late = F.coalesce(lag > lateness_ms, F.lit(False))
    return with_prior.groupBy("create_date").agg(
        F.count("*").alias("messages"),
        F.sum(late.cast("long")).alias("late"),
        F.coalesce(F.max(F.when(late, lag)), F.lit(0)).cast("long").alias("max_lag_ms"),
    )
