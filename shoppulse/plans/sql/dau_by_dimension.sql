WITH ranked AS (
  SELECT strftime(epoch_ms(ts), '%Y-%m-%d') AS log_date, mid, area,
         row_number() OVER (PARTITION BY strftime(epoch_ms(ts), '%Y-%m-%d'), mid
                            ORDER BY ts, area NULLS FIRST) AS rn
  FROM app_starts
)
SELECT log_date, lower(trim(area)) AS value, count(*) AS dau
FROM ranked WHERE rn = 1 GROUP BY 1, 2
