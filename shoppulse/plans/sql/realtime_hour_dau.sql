WITH firsts AS (
  SELECT strftime(epoch_ms(ts), '%Y-%m-%d') AS d, mid, strftime(epoch_ms(min(ts)), '%H') AS hour
  FROM app_starts GROUP BY 1, 2
), hours AS (
  SELECT lpad(CAST(h AS VARCHAR), 2, '0') AS hour FROM range(24) AS r(h)
)
SELECT hours.hour,
       CAST(count(*) FILTER (WHERE d = '2025-03-02') AS DECIMAL(38,2)) AS today,
       CAST(count(*) FILTER (WHERE d = '2025-03-01') AS DECIMAL(38,2)) AS yesterday
FROM hours LEFT JOIN firsts ON firsts.hour = hours.hour
GROUP BY 1
