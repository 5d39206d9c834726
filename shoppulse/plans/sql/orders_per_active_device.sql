WITH valid AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY msg_offset DESC) AS rn
  FROM order_info
  WHERE id IS NOT NULL AND trim(id) <> ''
    AND regexp_full_match(create_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
    AND try_strptime(create_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL
), clean AS (
  SELECT *, substr(create_time, 1, 10) AS create_date, substr(create_time, 12, 2) AS create_hour,
         TRY_CAST(trim(total_amount) AS DECIMAL(16,2)) AS amount
  FROM valid WHERE rn = 1
)
, dau AS (
  SELECT strftime(epoch_ms(ts), '%Y-%m-%d') AS day, count(DISTINCT mid) AS dau FROM app_starts GROUP BY 1
), ord AS (
  SELECT create_date AS day, count(*) AS orders FROM clean GROUP BY 1
)
SELECT coalesce(dau.day, ord.day) AS day, coalesce(dau.dau, 0) AS dau, coalesce(ord.orders, 0) AS orders,
       CASE WHEN coalesce(dau.dau, 0) > 0 THEN coalesce(ord.orders, 0) / dau.dau END AS ratio
FROM dau FULL OUTER JOIN ord ON dau.day = ord.day
