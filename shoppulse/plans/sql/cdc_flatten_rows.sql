WITH e AS (
  SELECT DISTINCT ON (feed_id) * FROM change_feed
  WHERE entry_type = 'ROWDATA' AND db_name = 'shopdb' AND table_name = 'order_info' AND event_type = 'INSERT'
)
, r AS (
  SELECT feed_id, CAST(i AS INTEGER) AS row_index, row_data[i] AS m
  FROM e, range(1, coalesce(len(row_data), 0) + 1) AS t(i)
)
SELECT feed_id, row_index, map_extract(m, 'id')[1] AS id, map_extract(m, 'user_id')[1] AS user_id,
       map_extract(m, 'province_id')[1] AS province_id, map_extract(m, 'total_amount')[1] AS total_amount,
       map_extract(m, 'create_time')[1] AS create_time, map_extract(m, 'order_status')[1] AS order_status
FROM r
