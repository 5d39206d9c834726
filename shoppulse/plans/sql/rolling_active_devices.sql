WITH active AS (
  SELECT DISTINCT mid, CAST(epoch_ms(ts) AS DATE) AS d FROM app_starts
), grid AS (
  SELECT CAST(g AS DATE) AS d
  FROM (SELECT min(d) AS lo, max(d) AS hi FROM active) b,
       generate_series(b.lo, b.hi, INTERVAL 1 DAY) AS t(g)
)
SELECT strftime(grid.d, '%Y-%m-%d') AS log_date,
       count(DISTINCT a.mid) FILTER (WHERE a.d = grid.d) AS dau,
       count(DISTINCT a.mid) FILTER (WHERE a.d > grid.d - 7) AS wau,
       count(DISTINCT a.mid) AS mau
FROM grid LEFT JOIN active a ON a.d <= grid.d AND a.d > grid.d - 28
GROUP BY 1
