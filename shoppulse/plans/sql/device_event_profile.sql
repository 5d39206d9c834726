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
SELECT * FROM p
