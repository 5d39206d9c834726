WITH firsts AS (
  SELECT CAST(epoch_ms(min(ts)) AS DATE) AS d, strftime(epoch_ms(min(ts)), '%H') AS h
  FROM app_starts GROUP BY CAST(epoch_ms(ts) AS DATE), mid
), counts AS (
  SELECT d, h, count(*) AS v FROM firsts GROUP BY 1, 2
), grid AS (
  SELECT CAST(g AS DATE) AS d, lpad(CAST(hh AS VARCHAR), 2, '0') AS h
  FROM (SELECT min(d) AS lo, max(d) AS hi FROM firsts) b,
       generate_series(b.lo, b.hi, INTERVAL 1 DAY) AS t(g),
       range(24) AS r(hh)
), filled AS (
  SELECT grid.d, grid.h, coalesce(counts.v, 0) AS v
  FROM grid LEFT JOIN counts USING (d, h)
), stats AS (
  SELECT d, h, v,
         count(v) OVER w AS n, avg(v) OVER w AS m, stddev_pop(v) OVER w AS sd
  FROM filled
  WINDOW w AS (PARTITION BY h ORDER BY d ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
)
SELECT strftime(d, '%Y-%m-%d') AS log_date, h AS log_hour, CAST(v AS BIGINT) AS dau,
       CASE WHEN n = 7 THEN m END AS baseline,
       CASE WHEN n = 7 AND sd <> 0 THEN (v - m) / sd END AS z,
       coalesce(CASE WHEN n = 7 AND sd <> 0 THEN abs((v - m) / sd) > 3 END, false) AS anomaly
FROM stats
