-- The orders of the topic with the last later change of each applied; deleted orders are gone.
WITH orders AS (
    SELECT * FROM order_info
    WHERE regexp_matches(id, '\S') AND regexp_full_match(create_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
      AND try_strptime(create_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY msg_offset DESC) = 1
), changes AS (
    SELECT feed_id, event_type, unnest(row_data) AS r, generate_subscripts(row_data, 1) AS place FROM order_changes
    WHERE entry_type = 'ROWDATA' AND db_name = 'shopdb' AND table_name = 'order_info' AND event_type IN ('UPDATE', 'DELETE')
), last_change AS (
    SELECT r['id'] AS id, * FROM changes QUALIFY row_number() OVER (PARTITION BY r['id'] ORDER BY feed_id DESC, place DESC) = 1
), current AS (
    SELECT o.id, o.create_time[1:10] AS create_date,
           CASE WHEN c.r IS NULL THEN o.order_status ELSE c.r['order_status'] END AS order_status,
           CASE WHEN c.r IS NULL THEN o.operate_time ELSE c.r['operate_time'] END AS operate_time,
           CASE WHEN c.r IS NULL THEN o.total_amount ELSE c.r['total_amount'] END AS amount,
           CASE WHEN c.r IS NULL THEN o.consignee_tel ELSE c.r['consignee_tel'] END AS tel
    FROM orders o LEFT JOIN last_change c USING (id)
    WHERE c.event_type IS DISTINCT FROM 'DELETE'
)
SELECT id, order_status, operate_time, try_cast(trim(amount) AS DECIMAL(16, 2)) AS total_amount, tel[1:4] || '*******' AS consignee_tel, create_date
FROM current
