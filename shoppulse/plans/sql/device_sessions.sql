WITH o AS (
  SELECT mid, ts, uid, lag(ts) OVER (PARTITION BY mid ORDER BY ts) AS prev FROM app_actions
), s AS (
  SELECT *, sum(CASE WHEN prev IS NULL OR ts - prev > 1800000 THEN 1 ELSE 0 END)
              OVER (PARTITION BY mid ORDER BY ts ROWS UNBOUNDED PRECEDING) AS sid
  FROM o
)
SELECT mid, min(ts) AS session_start, max(ts) AS session_end, count(*) AS actions, count(DISTINCT uid) AS accounts
FROM s GROUP BY mid, sid
