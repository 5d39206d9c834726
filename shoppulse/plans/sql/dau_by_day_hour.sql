WITH firsts AS (
  SELECT strftime(epoch_ms(ts), '%Y-%m-%d') AS log_date, mid, min(ts) AS ts
  FROM app_starts GROUP BY 1, 2
)
SELECT log_date, strftime(epoch_ms(ts), '%H') AS log_hour, count(*) AS dau
FROM firsts GROUP BY 1, 2
