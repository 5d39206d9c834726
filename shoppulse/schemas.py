"""Declared schemas of the input tables and of the stored output tables.

Nothing is inferred from data: every reader and stream source uses these.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()


def _fields(names, typ=S):
    return [T.StructField(n, typ, True) for n in names]


APP_STARTS = T.StructType(
    _fields(["mid", "uid", "os", "appid", "area", "ch", "type", "vs"]) + [T.StructField("ts", L, True)]
)

APP_ACTIONS = T.StructType(
    _fields(["mid", "uid", "os", "appid", "area", "ch", "type", "evid", "pgid", "npgid", "itemid"])
    + [T.StructField("ts", L, True)]
)

LOG_LINES = T.StructType(
    [
        T.StructField("line_id", L, True),
        T.StructField("recv_ts", T.TimestampType(), True),
        T.StructField("body", S, True),
    ]
)

CHANGE_FEED = T.StructType(
    [
        T.StructField("feed_id", L, True),
        T.StructField("batch_id", L, True),
        T.StructField("entry_type", S, True),
        T.StructField("db_name", S, True),
        T.StructField("table_name", S, True),
        T.StructField("event_type", S, True),
        T.StructField("exec_ts", T.TimestampType(), True),
        T.StructField("row_data", T.ArrayType(T.MapType(S, S, True), True), True),
    ]
)

# The eighteen text fields of an order message, in message order.
ORDER_FIELDS = [
    "id", "province_id", "consignee", "order_comment", "consignee_tel", "order_status",
    "payment_way", "user_id", "img_url", "total_amount", "expire_time", "delivery_address",
    "create_time", "operate_time", "tracking_no", "parent_order_id", "out_trade_no", "trade_body",
]

ORDER_INFO = T.StructType([T.StructField("msg_offset", L, True)] + _fields(ORDER_FIELDS))

ORDER_DETAIL = T.StructType(
    [
        T.StructField("id", L, True),
        T.StructField("order_id", L, True),
        T.StructField("sku_id", L, True),
        T.StructField("sku_name", S, True),
        T.StructField("img_url", S, True),
        T.StructField("order_price", T.DecimalType(16, 2), True),
        T.StructField("sku_num", T.IntegerType(), True),
        T.StructField("create_time", T.TimestampType(), True),
    ]
)

USER_INFO = T.StructType(
    [T.StructField("id", L, True)]
    + _fields(["login_name", "nick_name", "name", "phone_num", "email"])
    + [
        T.StructField("user_level", T.IntegerType(), True),
        T.StructField("birthday", T.DateType(), True),
        T.StructField("gender", S, True),
        T.StructField("create_time", T.TimestampType(), True),
        T.StructField("operate_time", T.TimestampType(), True),
    ]
)

SKU_INFO = T.StructType(
    [
        T.StructField("id", L, True),
        T.StructField("spu_id", L, True),
        T.StructField("price", T.DecimalType(16, 2), True),
        T.StructField("sku_name", S, True),
        T.StructField("sku_desc", S, True),
        T.StructField("weight", T.DecimalType(10, 2), True),
        T.StructField("tm_id", L, True),
        T.StructField("category3_id", L, True),
        T.StructField("create_time", T.TimestampType(), True),
    ]
)

PROVINCE = T.StructType(
    [T.StructField("id", L, True)] + _fields(["name", "region_id", "area_code", "iso_code"])
)

# Actions with the position on the topic and the time at which it delivered them.
ACTION_ARRIVALS = T.StructType(
    [T.StructField("arrival_id", L, True), T.StructField("arrived_ts", T.TimestampType(), True), *APP_ACTIONS.fields]
)

TABLES = {
    "action_arrivals": ACTION_ARRIVALS,
    "order_changes": CHANGE_FEED,
    "app_starts": APP_STARTS,
    "app_actions": APP_ACTIONS,
    "log_lines": LOG_LINES,
    "change_feed": CHANGE_FEED,
    "order_info": ORDER_INFO,
    "order_detail": ORDER_DETAIL,
    "user_info": USER_INFO,
    "sku_info": SKU_INFO,
    "province": PROVINCE,
}
