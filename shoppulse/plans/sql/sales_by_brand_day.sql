WITH valid AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY msg_offset DESC) AS rn
  FROM order_info
  WHERE id IS NOT NULL AND trim(id) <> ''
    AND regexp_full_match(create_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
    AND try_strptime(create_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL
), lines AS (
  SELECT substr(v.create_time, 1, 10) AS dt, l.sku_id, l.sku_num, l.order_price * l.sku_num AS rev
  FROM order_detail l JOIN valid v ON v.rn = 1 AND l.order_id = TRY_CAST(v.id AS BIGINT)
)
SELECT dt, s.tm_id, count(*) AS lines, CAST(sum(sku_num) AS BIGINT) AS units, CAST(sum(rev) AS DECIMAL(38,2)) AS revenue
FROM lines JOIN sku_info s ON s.id = lines.sku_id GROUP BY 1, 2
