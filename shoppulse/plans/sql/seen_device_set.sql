SELECT DISTINCT strftime(epoch_ms(ts), '%Y-%m-%d') AS log_date, mid
FROM app_starts
