-- Periods of each order's status, from its first message and the later changes.
WITH first AS (
    SELECT id, order_status, try_strptime(create_time, '%Y-%m-%d %H:%M:%S') AS since FROM order_info
    WHERE regexp_matches(id, '\S') AND regexp_full_match(create_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
      AND try_strptime(create_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY msg_offset) = 1
), changes AS (
    SELECT DISTINCT feed_id, place, event_type, exec_ts, r['id'] AS id, r['order_status'] AS order_status FROM (
    SELECT feed_id, event_type, exec_ts, unnest(row_data) AS r, generate_subscripts(row_data, 1) AS place FROM order_changes
    WHERE entry_type = 'ROWDATA' AND db_name = 'shopdb' AND table_name = 'order_info' AND event_type IN ('UPDATE', 'DELETE'))
), events AS (
    SELECT id, -1 AS feed_id, 0 AS place, order_status, since FROM first
    UNION ALL
    SELECT id, feed_id, place, CASE event_type WHEN 'UPDATE' THEN order_status END, exec_ts FROM changes
    WHERE id IN (SELECT id FROM first) AND (event_type = 'DELETE' OR order_status IS NOT NULL)
), turns AS (
    SELECT *, lag(order_status) OVER (PARTITION BY id ORDER BY feed_id, place) AS before FROM events
    QUALIFY feed_id = -1 OR order_status IS DISTINCT FROM before
), periods AS (
    SELECT *, lead(since) OVER (PARTITION BY id ORDER BY feed_id, place) AS valid_to FROM turns
)
SELECT id, row_number() OVER (PARTITION BY id ORDER BY feed_id, place) AS version, order_status, since AS valid_from, valid_to
FROM periods WHERE order_status IS NOT NULL
