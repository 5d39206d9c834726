SELECT strftime(epoch_ms(ts), '%Y-%m-%d') AS log_date, count(DISTINCT mid) AS dau
FROM app_starts
GROUP BY 1
