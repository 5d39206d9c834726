WITH w AS (
  SELECT a.*, ((ts // 5000) + 1 + j) * 5000 AS window_end FROM app_actions a, range(6) AS t(j)
), p AS (
  SELECT mid, window_end,
         coalesce(list_sort(list_distinct(list(uid) FILTER (WHERE evid = 'coupon'))), []) AS uids,
         coalesce(list_sort(list_distinct(list(itemid) FILTER (WHERE evid = 'coupon'))), []) AS item_ids,
         coalesce(list(evid ORDER BY ts, evid) FILTER (WHERE evid IS NOT NULL), []) AS events,
         coalesce(bool_or(evid = 'clickItem'), false) AS clicked
  FROM w GROUP BY mid, window_end
)
, a AS (SELECT mid, window_end, uids, item_ids, events FROM p WHERE len(uids) >= 3 AND NOT clicked
), t AS (
  SELECT mid || '_' || CAST(window_end // 60000 AS VARCHAR) AS alert_id, *,
         row_number() OVER (PARTITION BY mid || '_' || CAST(window_end // 60000 AS VARCHAR) ORDER BY window_end DESC) AS rn
  FROM a
), stored AS (
  SELECT alert_id, mid, uids, item_ids, events, window_end AS ts, strftime(epoch_ms(window_end), '%Y-%m-%d') AS alert_date
  FROM t WHERE rn = 1
)
SELECT alert_date, count(*) AS alerts, count(DISTINCT mid) AS devices FROM stored GROUP BY 1
