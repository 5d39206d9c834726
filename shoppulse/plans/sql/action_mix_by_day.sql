SELECT strftime(epoch_ms(ts), '%Y-%m-%d') AS day, evid, count(*) AS actions, count(DISTINCT mid) AS devices
FROM app_actions GROUP BY 1, 2
