SELECT strftime(epoch_ms(ts), '%Y-%m-%d') AS day, mid,
       count(DISTINCT uid) AS accounts,
       count(DISTINCT uid) FILTER (WHERE evid = 'coupon') AS coupon_accounts,
       count(*) FILTER (WHERE evid = 'clickItem') AS clicks
FROM app_actions GROUP BY 1, 2 HAVING count(DISTINCT uid) >= 3
