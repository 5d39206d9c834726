WITH b AS (
  SELECT mid, ts // 5000 AS pane,
         coalesce(list_sort(list_distinct(list(uid) FILTER (WHERE evid = 'coupon'))), []) AS uids,
         coalesce(list_sort(list_distinct(list(itemid) FILTER (WHERE evid = 'coupon'))), []) AS item_ids,
         coalesce(list(evid ORDER BY ts, evid) FILTER (WHERE evid IS NOT NULL), []) AS events,
         coalesce(bool_or(evid = 'clickItem'), false) AS clicked
  FROM app_actions GROUP BY 1, 2
), c AS (
  SELECT mid, (pane + 1 + j) * 5000 AS window_end, pane, uids, item_ids, events
  FROM b, range(6) AS t(j) WHERE len(uids) >= 3 AND NOT clicked
), a AS (
  SELECT mid, window_end, uids, item_ids, events FROM (
    SELECT *, row_number() OVER (PARTITION BY mid, window_end ORDER BY pane DESC) AS rn FROM c) WHERE rn = 1
)
SELECT * FROM a
