WITH e AS (
  SELECT DISTINCT ON (feed_id) * FROM change_feed
  WHERE entry_type = 'ROWDATA' AND db_name = 'shopdb' AND table_name = 'order_info' AND event_type = 'INSERT'
)
SELECT feed_id, batch_id, exec_ts, CAST(coalesce(len(row_data), 0) AS INTEGER) AS row_count FROM e
