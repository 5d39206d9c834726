SELECT msg_offset, id, TRY_CAST(trim(total_amount) AS DECIMAL(16,2)) AS total_amount,
       TRY_CAST(trim(total_amount) AS DECIMAL(16,2)) IS NOT NULL AS amount_ok
FROM order_info
