WITH ranked AS (
  SELECT mid, ts, ch,
         row_number() OVER (PARTITION BY mid ORDER BY ts, ch NULLS FIRST) AS rn
  FROM app_starts
)
SELECT strftime(epoch_ms(ts), '%Y-%m-%d') AS first_date, lower(trim(ch)) AS channel, count(*) AS new_devices
FROM ranked WHERE rn = 1 GROUP BY 1, 2
