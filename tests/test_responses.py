"""The dashboard's JSON answers against a plain count."""

import collections
import datetime as dt
import json

import pytest
from shoppulse.schemas import APP_STARTS, ORDER_FIELDS, ORDER_INFO
from shoppulse.streaming.responses import TILE_NAMES, Responses
from tests.compare import duck

CLEAN = r"""SELECT create_time[1:10], create_time[12:13], try_cast(trim(total_amount) AS DECIMAL(16, 2)) FROM order_info
WHERE regexp_matches(id, '\S') AND regexp_full_match(create_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
AND try_strptime(create_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL QUALIFY row_number() OVER (PARTITION BY id ORDER BY msg_offset DESC) = 1"""


def expected(base):
    con = duck(base)
    firsts = con.execute("SELECT strftime(epoch_ms(ts), '%Y-%m-%d') AS day, mid, min(ts) FROM app_starts GROUP BY ALL ORDER BY day").fetchall()
    hours = collections.defaultdict(lambda: ({}, {}))
    new, known = collections.Counter(), set()
    for day, mid, ts in firsts:
        hour = f"{ts // 3_600_000 % 24:02d}"
        hours[day][0][hour] = hours[day][0].get(hour, 0) + 1
        new[day] += mid not in known
        known.add(mid)
    for day, hour, amount in con.execute(CLEAN).fetchall():
        amounts = hours[day][1]
        if amount is not None:
            amounts[hour] = amounts.get(hour, 0) + amount
    out = {}
    for day in list(hours):
        before = (dt.date.fromisoformat(day) - dt.timedelta(1)).isoformat()
        devices, amounts = hours[day]
        old = hours[before] if before in hours else ({}, {})
        values = {"dau": sum(devices.values()), "new_mid": new[day], "order_amount": float(sum(amounts.values())) if amounts else None}
        out[day, "total"] = [{"id": i, "name": TILE_NAMES[i], "value": v} for i, v in values.items()]
        for report, today, yesterday in (("hour_dau", devices, old[0]), ("hour_order_amount", amounts, old[1])):
            out[day, report] = {"today": {h: float(v) for h, v in today.items()}, "yesterday": {h: float(v) for h, v in yesterday.items()}}
    return out


def test_one_day_and_a_late_start(spark, scratch_dir):
    """Starts and an order made up for the test."""
    served = Responses(spark, f"{scratch_dir}/out")
    day = 1_740_787_200_000

    def arrive(name, mid, ts):
        spark.createDataFrame([(mid, *[None] * 7, ts)], APP_STARTS).write.parquet(f"{scratch_dir}/starts/{name}")
        served.store_devices(spark.readStream.schema(APP_STARTS).parquet(f"{scratch_dir}/starts/*"))

    def total(date):
        return {t["id"]: t["value"] for r in served.answer("total", date).collect() for t in json.loads(r.body)}

    row = dict.fromkeys(ORDER_FIELDS) | {"id": "1", "create_time": "2025-03-02 10:00:00", "total_amount": "N/A"}
    spark.createDataFrame([(1, *row.values())], ORDER_INFO).write.parquet(f"{scratch_dir}/orders")
    served.store_orders(spark.readStream.schema(ORDER_INFO).parquet(f"{scratch_dir}/orders"))
    arrive("a", "m", day + 86_400_000)
    assert total("2025-03-02") == {"dau": 1, "new_mid": 1, "order_amount": None}
    arrive("b", "m", day)
    assert total("2025-03-02") == {"dau": 1, "new_mid": 0, "order_amount": None}
    assert total("2025-03-01") == {"dau": 1, "new_mid": 1, "order_amount": None}
    assert json.loads(served.answer("hour_dau", "2025-03-02").first().body) == {"today": {"00": 1}, "yesterday": {"00": 1}}
    assert served.answer("total").count() == 0
    for report, date in (("sales", "2025-03-02"), ("total", "2 March")):
        with pytest.raises(ValueError):
            served.answer(report, date)
