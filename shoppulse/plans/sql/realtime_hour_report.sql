WITH valid AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY msg_offset DESC) AS rn
  FROM order_info
  WHERE id IS NOT NULL AND trim(id) <> ''
    AND regexp_full_match(create_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
    AND try_strptime(create_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL
), clean AS (
  SELECT substr(create_time, 1, 10) AS create_date, substr(create_time, 12, 2) AS create_hour,
         TRY_CAST(trim(total_amount) AS DECIMAL(16,2)) AS amount
  FROM valid WHERE rn = 1
), hours AS (
  SELECT lpad(CAST(h AS VARCHAR), 2, '0') AS hour FROM range(24) AS r(h)
)
SELECT hours.hour,
       CAST(coalesce(sum(amount) FILTER (WHERE create_date = '2025-03-02'), 0) AS DECIMAL(38,2)) AS today,
       CAST(coalesce(sum(amount) FILTER (WHERE create_date = '2025-03-01'), 0) AS DECIMAL(38,2)) AS yesterday
FROM hours LEFT JOIN clean ON clean.create_hour = hours.hour
GROUP BY 1
