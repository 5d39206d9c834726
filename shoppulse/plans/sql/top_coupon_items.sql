WITH c AS (
  SELECT strftime(epoch_ms(ts), '%Y-%m-%d') AS day, itemid, count(*) AS coupons, count(DISTINCT mid) AS devices
  FROM app_actions WHERE evid = 'coupon' AND itemid IS NOT NULL GROUP BY 1, 2
), r AS (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY coupons DESC, itemid) AS rank FROM c
)
SELECT day, CAST(rank AS INTEGER) AS rank, itemid, coupons, devices FROM r WHERE rank <= 10
