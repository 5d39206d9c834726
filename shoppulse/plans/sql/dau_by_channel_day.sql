WITH ranked AS (
  SELECT mid, ch, row_number() OVER (PARTITION BY mid ORDER BY ts, ch NULLS FIRST) AS rn FROM app_starts
), firsts AS (
  SELECT mid, lower(trim(ch)) AS channel FROM ranked WHERE rn = 1
), active AS (
  SELECT DISTINCT strftime(epoch_ms(ts), '%Y-%m-%d') AS log_date, mid FROM app_starts
)
SELECT active.log_date, firsts.channel, count(*) AS dau
FROM active JOIN firsts USING (mid)
GROUP BY 1, 2
