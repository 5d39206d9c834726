WITH firsts AS (SELECT mid, min(ts) AS ts FROM app_starts GROUP BY mid)
SELECT strftime(epoch_ms(ts), '%Y-%m-%d') AS log_date, count(*) AS new_devices
FROM firsts GROUP BY 1
