WITH active AS (
  SELECT DISTINCT mid, CAST(epoch_ms(ts) AS DATE) AS d FROM app_starts
), firsts AS (
  SELECT mid, min(d) AS first_d FROM active GROUP BY mid
)
SELECT strftime(f.first_d, '%Y-%m-%d') AS first_date,
       count(*) AS cohort,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM active a WHERE a.mid = f.mid AND a.d = f.first_d + 1)) AS day1,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM active a WHERE a.mid = f.mid AND a.d = f.first_d + 7)) AS day7
FROM firsts f GROUP BY 1
