-- Computes the alert of every device and minute anew after each batch that brings actions for it.
WITH r AS (
    SELECT *, date_trunc('hour', arrived_ts) AS b FROM action_arrivals
), w AS (
    SELECT r.*, (ts // 5000 + 1 + j) * 5000 AS e, (ts // 5000 + 1 + j) * 5000 // 60000 AS minute FROM r, range(6) AS t(j)
), points AS (
    SELECT DISTINCT mid, minute, b FROM w
), seen AS (
    SELECT p.mid, p.minute, p.b, w.e,
           list_sort(list_distinct(list(uid) FILTER (WHERE evid = 'coupon'))) AS uids,
           list_sort(list_distinct(list(itemid) FILTER (WHERE evid = 'coupon'))) AS items,
           list(evid ORDER BY ts, evid) FILTER (WHERE evid IS NOT NULL) AS events,
           coalesce(bool_or(evid = 'clickItem'), false) AS clicked
    FROM points p JOIN w ON w.mid = p.mid AND w.minute = p.minute AND w.b <= p.b GROUP BY ALL
), stored AS (
    SELECT mid, minute, b, max_by({'e': e, 'uids': uids, 'items': items, 'events': events}::VARCHAR, e) FILTER (WHERE len(uids) >= 3 AND NOT clicked) AS now
    FROM seen GROUP BY ALL
), turns AS (
    SELECT *, lag(now) OVER (PARTITION BY mid, minute ORDER BY b) AS before FROM stored
), clock AS (
    SELECT b, max(max(ts)) OVER (ORDER BY b ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS w FROM r GROUP BY b
), late AS (
    SELECT b, now, before, w - (minute + 1) * 60000 AS age FROM turns JOIN clock USING (b) WHERE now IS DISTINCT FROM before AND (minute + 1) * 60000 <= w
)
SELECT clock.b AS batch_start, count(*) FILTER (WHERE before IS NULL AND now IS NOT NULL) AS created,
       count(*) FILTER (WHERE before IS NOT NULL AND now IS NOT NULL) AS replaced,
       count(*) FILTER (WHERE before IS NOT NULL AND now IS NULL) AS withdrawn, max(age) AS max_age_ms
FROM clock LEFT JOIN late USING (b) GROUP BY clock.b
