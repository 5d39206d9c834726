WITH per AS (
  SELECT strftime(epoch_ms(ts), '%Y-%m-%d') AS day, mid, count(*) AS n FROM app_actions GROUP BY 1, 2
), ranked AS (
  SELECT *, sum(n) OVER (PARTITION BY day) AS actions, count(*) OVER (PARTITION BY day) AS devices,
         row_number() OVER (PARTITION BY day ORDER BY n DESC, mid) AS rank
  FROM per
)
SELECT day, CAST(actions AS BIGINT) AS actions, devices, mid AS top_mid, n AS top_actions, n / actions AS top_share
FROM ranked WHERE rank = 1
