WITH valid AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY msg_offset DESC) AS rn
  FROM order_info
  WHERE id IS NOT NULL AND trim(id) <> ''
    AND regexp_full_match(create_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
    AND try_strptime(create_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL
)
SELECT id, province_id, consignee, order_comment,
       CASE WHEN consignee_tel IS NOT NULL THEN substr(consignee_tel, 1, 4) || '*******' END AS consignee_tel,
       order_status, payment_way, user_id, img_url,
       TRY_CAST(trim(total_amount) AS DECIMAL(16,2)) AS total_amount,
       expire_time, delivery_address, create_time, operate_time, tracking_no, parent_order_id, out_trade_no, trade_body,
       substr(create_time, 1, 10) AS create_date, substr(create_time, 12, 2) AS create_hour
FROM valid WHERE rn = 1
