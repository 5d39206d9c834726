WITH v AS (
  SELECT msg_offset, substr(create_time, 1, 10) AS create_date,
         epoch_ms(strptime(create_time, '%Y-%m-%d %H:%M:%S')) AS t
  FROM order_info
  WHERE regexp_full_match(create_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
    AND try_strptime(create_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL
), p AS (
  SELECT *, max(t) OVER (ORDER BY msg_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - t AS lag
  FROM v
)
SELECT create_date, count(*) AS messages,
       count(*) FILTER (WHERE lag > 600000) AS late,
       coalesce(max(lag) FILTER (WHERE lag > 600000), 0) AS max_lag_ms
FROM p GROUP BY 1
