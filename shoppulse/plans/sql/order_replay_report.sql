SELECT id, count(*) AS messages, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       arg_max(order_status, msg_offset) AS last_status,
       count(DISTINCT coalesce(order_status, chr(0))) > 1 AS status_changed
FROM order_info WHERE id IS NOT NULL
GROUP BY id HAVING count(*) >= 2
