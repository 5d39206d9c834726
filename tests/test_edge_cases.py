"""Hand-built rows for the decisions the queries make: routing, stamping, masking, days, alerts, bands."""

import datetime as dt
import decimal
import json

import pytest
from pyspark.sql import functions as F

from shoppulse import schemas
from shoppulse.functions.text import mask_phone, matches_keyword, parse_amount
from shoppulse.functions.time import is_datetime_text, previous_day
from shoppulse.operators import activity as A
from shoppulse.operators import orders as O
from shoppulse.operators import reports as R
from shoppulse.operators import sales as S

BASE = 1_740_787_200_000  # 2025-03-01 00:00:00 UTC in epoch ms


def lines(spark, bodies):
    recv = dt.datetime(2025, 3, 1, 0, 0, 5, 123456)
    rows = [(i + 1, recv, b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, schemas.LOG_LINES)


def test_column_helpers(spark):
    df = spark.createDataFrame(
        [("13812345678", " 12.50 ", "2024-01-02 09:15:00", "2024-03-01"),
         ("13", "N/A", "2024-01-02", "2024-01-01"),
         ("", "", "2024/01/02 09:15:00", "x"),
         (None, None, "2025-02-30 10:00:00", None),
         ("+86 13912345678", "1e3", None, "2025-03-01")],
        "tel string, amt string, ct string, d string",
    )
    got = df.select(
        mask_phone("tel").alias("m"), parse_amount("amt").alias("a"), is_datetime_text("ct").alias("v"), previous_day("d").alias("p")
    ).collect()
    assert [r.m for r in got] == ["1381*******", "13*******", "*******", None, "+86 *******"]
    assert [r.a for r in got] == [decimal.Decimal("12.50"), None, None, None, decimal.Decimal("1000.00")]
    assert [r.v for r in got] == [True, False, False, False, False]
    assert [r.p for r in got] == ["2024-02-29", "2023-12-31", None, None, "2025-02-28"]


def test_keyword_matches_whole_tokens(spark):
    df = spark.createDataFrame([("Rose  GOLD mug",), ("cold old kettle",), ("Golden",), ("ÄPFEL gold",)], "n string")
    def hits(k):
        return [r.n for r in df.where(matches_keyword(F.col("n"), k)).collect()]
    assert hits("gold") == ["Rose  GOLD mug", "ÄPFEL gold"]
    assert hits("old") == ["cold old kettle"]
    assert hits("  GOLD   rose ") == ["Rose  GOLD mug"]
    assert hits("äpfel") == ["ÄPFEL gold"]
    assert len(hits("")) == 4


def starts(spark, rows):
    full = [(m, u, "ios", "app", "area", "ch", "startup", "1.0", ts) for m, u, ts in rows]
    return spark.createDataFrame(full, schemas.APP_STARTS)


def test_first_start_per_day_and_hour(spark):
    day2 = BASE + 86_400_000
    df = starts(spark, [("d1", "1", BASE + 9 * 3_600_000 + 600_000), ("d1", "2", BASE + 15 * 3_600_000),
                        ("d2", "1", day2 - 1000), ("d2", "1", day2 + 1000), ("d2", "1", day2 + 1000)])
    firsts = sorted((r.log_date, r.mid, r.log_hour, r.uid) for r in A.first_starts(df).collect())
    assert firsts == [("2025-03-01", "d1", "09", "1"), ("2025-03-01", "d2", "23", "1"), ("2025-03-02", "d2", "00", "1")]
    hours = {(r.log_date, r.log_hour): r.dau for r in A.dau_by_day_hour(df).collect()}
    assert hours == {("2025-03-01", "09"): 1, ("2025-03-01", "23"): 1, ("2025-03-02", "00"): 1}


def test_empty_day_reports(spark):
    df = starts(spark, [("d1", "1", BASE)])
    clean = O.clean_orders(spark.createDataFrame([], schemas.ORDER_INFO))
    tiles = {r.id: r.value for r in R.realtime_total(df, clean, "2030-01-01").collect()}
    assert tiles == {"dau": 0, "new_mid": 0, "order_amount": None}
    series = R.realtime_hour(spark, df, clean, "dau", "2030-01-01").collect()
    assert len(series) == 24 and all(r.today == 0 and r.yesterday == 0 for r in series)
    with pytest.raises(ValueError):
        R.realtime_hour(spark, df, clean, "revenue", "2030-01-01")
    with pytest.raises(ValueError):
        R.realtime_total(df, clean, "2030-13-01")


def test_hour_series_json_keeps_only_non_empty_hours(spark):
    df = starts(spark, [("d1", "1", BASE + 3_600_000), ("d2", "1", BASE + 86_400_000 + 2 * 3_600_000)])
    clean = O.clean_orders(spark.createDataFrame([], schemas.ORDER_INFO))
    js = json.loads(R.hour_series_json(R.realtime_hour(spark, df, clean, "dau", "2025-03-02")).collect()[0].json)
    assert js == {"today": {"02": 1.0}, "yesterday": {"01": 1.0}}


def actions(spark, rows):
    full = [("dev", u, "ios", "app", "a", None, "event", e, "1", "2", i, BASE + int(s * 1000)) for s, u, e, i in rows]
    return spark.createDataFrame(full, schemas.APP_ACTIONS)


def test_age_bands_and_whole_years(spark):
    df = spark.createDataFrame(
        [(dt.date(2006, 3, 3), 19), (dt.date(2005, 3, 2), 20), (dt.date(1995, 3, 2), 30), (dt.date(1994, 3, 1), 31),
         (dt.date(2000, 2, 29), None)],
        "b date, expect int",
    )
    got = df.select(S.whole_years("b", F.lit(dt.date(2025, 3, 2))).alias("age"), "expect").collect()
    assert [r.age for r in got[:4]] == [18, 20, 30, 31]
    bands = df.select(S.age_band(F.col("expect")).alias("band")).collect()
    assert [r.band for r in bands] == ["under 20", "20-30", "20-30", "over 30", None]
    leap = spark.range(1).select(
        S.whole_years(F.lit(dt.date(2000, 2, 29)), F.lit(dt.date(2025, 2, 28))).alias("a"),
        S.whole_years(F.lit(dt.date(2000, 2, 29)), F.lit(dt.date(2025, 3, 1))).alias("b"),
    ).collect()[0]
    assert (leap.a, leap.b) == (24, 25)


def test_page_size_is_checked():
    with pytest.raises(ValueError):
        S.check_page(1, 25)
    with pytest.raises(ValueError):
        S.check_page(0, 20)


def test_late_orders_against_earlier_arrivals(spark):
    rows = [
        (1, "a", "2025-03-01 10:00:00"),
        (2, "b", "2025-03-01 09:55:00"),
        (3, "c", "2025-03-01 09:49:59"),
        (4, "d", "bad"),
        (5, "e", "2025-03-01 11:00:00"),
        (6, "f", "2025-02-28 23:00:00"),
    ]
    msgs = spark.createDataFrame([(o, i, t) for o, i, t in rows], "msg_offset long, id string, create_time string")
    got = {r.create_date: (r.messages, r.late, r.max_lag_ms) for r in O.late_order_report(msgs, rows_per_block=2).collect()}
    assert got == {"2025-03-01": (4, 1, 601_000), "2025-02-28": (1, 1, 43_200_000)}


def test_tiles_serialize_as_json_array(spark):
    df = starts(spark, [("d1", "1", BASE + 86_400_000)])
    msgs = spark.createDataFrame(
        [(1, "o1", "2025-03-02 10:00:00", "12.50"), (2, "o2", "2025-03-02 11:00:00", "N/A")],
        "msg_offset long, id string, create_time string, total_amount string",
    )
    tiles = R.realtime_total(df, O.clean_orders(msgs), "2025-03-02")
    got = json.loads(R.tiles_json(tiles).collect()[0].json)
    assert {t["id"]: t["value"] for t in got} == {"dau": 1.0, "new_mid": 1.0, "order_amount": 12.5}
    assert all(set(t) == {"id", "name", "value"} for t in got)


def test_report_day_defaults_to_today(spark):
    from shoppulse.functions.time import report_day

    clock = F.lit(dt.datetime(2025, 3, 2, 23, 30, tzinfo=dt.timezone.utc))
    got = spark.range(1).select(report_day(None, clock).alias("a"), report_day("2024-01-05", clock).alias("b")).collect()[0]
    assert (got.a, got.b) == ("2025-03-02", "2024-01-05")


def test_large_cluster_settings_apply_to_a_builder():
    from shoppulse.session import LARGE_CLUSTER_CONF, configure

    class Recorder:
        def __init__(self):
            self.conf = {}

        def config(self, k, v):
            self.conf[k] = v
            return self

    got = configure(Recorder(), {"spark.sql.shuffle.partitions": "400"}).conf
    assert got["spark.sql.adaptive.skewJoin.enabled"] == "true"
    assert got["spark.sql.shuffle.partitions"] == "400"
    assert set(LARGE_CLUSTER_CONF) <= set(got)


def test_creation_times_and_ids_are_judged_to_the_last_character(spark):
    from shoppulse.functions.time import is_datetime_text
    from shoppulse.operators.orders import has_key

    times = ["2025-03-02 09:15:59", "2025-03-02 09:15:60", "2025-03-02 09:15:00\n", None]
    rows = spark.createDataFrame([(t,) for t in times], "t string")
    assert [r[0] for r in rows.select(is_datetime_text("t")).collect()] == [True, False, False, False]
    ids = spark.createDataFrame([("7",), ("\t",), (" ",), (None,)], "id string")
    assert [r[0] for r in ids.select(has_key("id")).collect()] == [True, False, False, False]


def test_a_large_day_is_written_by_several_tasks(spark, scratch_dir):
    import os

    from shoppulse.sources.sinks import cluster_by_partition

    old = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1m")
    try:
        rows = spark.range(400_000).selectExpr("id", "uuid() AS text", "'2025-03-02' AS day")
        cluster_by_partition(rows, "day").write.partitionBy("day").parquet(f"{scratch_dir}/days")
    finally:
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", old)
    assert len([f for f in os.listdir(f"{scratch_dir}/days/day=2025-03-02") if f.endswith(".parquet")]) > 1


def test_orders_that_moved_to_another_day_are_found_there_only(spark):
    """A day's messages bring all others of their orders, so the last one decides."""
    from shoppulse.operators.orders import clean_orders, messages_of_day

    messages = spark.createDataFrame(
        [("1", 1, "2025-03-02 10:00:00"), ("1", 2, "2025-03-03 10:00:00"), ("2", 3, "2025-03-03 11:00:00"),
         ("3", 4, "2025-03-01 09:00:00"), ("3", 5, "2025-03-02 09:00:00"), (None, 6, "2025-03-02 12:00:00"), ("4", 7, None)],
        "id string, msg_offset long, create_time string",
    ).selectExpr("*", "'1.00' AS total_amount")
    found = clean_orders(messages_of_day(messages, "2025-03-02")).where("create_date = '2025-03-02'")
    assert [(r.id, r.msg_offset) for r in found.collect()] == [("3", 5)]
