WITH valid AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY msg_offset DESC) AS rn
  FROM order_info
  WHERE id IS NOT NULL AND trim(id) <> ''
    AND regexp_full_match(create_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
    AND try_strptime(create_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL
), clean AS (
  SELECT substr(create_time, 1, 10) AS create_date, TRY_CAST(trim(total_amount) AS DECIMAL(16,2)) AS amount
  FROM valid WHERE rn = 1
), dev AS (
  SELECT mid, min(strftime(epoch_ms(ts), '%Y-%m-%d')) AS first_day,
         bool_or(strftime(epoch_ms(ts), '%Y-%m-%d') = '2025-03-02') AS on_day
  FROM app_starts GROUP BY mid
)
SELECT 'dau' AS id, 'Daily active devices' AS name,
       CAST((SELECT count(*) FROM dev WHERE on_day) AS DECIMAL(38,2)) AS value
UNION ALL
SELECT 'new_mid', 'New devices',
       CAST((SELECT count(*) FROM dev WHERE on_day AND first_day = '2025-03-02') AS DECIMAL(38,2))
UNION ALL
SELECT 'order_amount', 'Gross order amount',
       CAST((SELECT sum(amount) FROM clean WHERE create_date = '2025-03-02') AS DECIMAL(38,2))
