WITH held AS (
    SELECT DISTINCT order_id, sku_id FROM order_detail WHERE order_id IS NOT NULL AND sku_id IS NOT NULL
), totals AS (
    SELECT sku_id, count(*) AS orders FROM held GROUP BY sku_id
), shared AS (
    SELECT a.sku_id, b.sku_id AS other_sku_id, count(*) AS shared_orders FROM held a JOIN held b ON a.order_id = b.order_id AND a.sku_id <> b.sku_id GROUP BY ALL
)
SELECT s.sku_id, row_number() OVER (PARTITION BY s.sku_id ORDER BY shared_orders DESC, o.orders, other_sku_id) AS rank,
       other_sku_id, shared_orders, shared_orders / t.orders AS share
FROM shared s JOIN totals t ON t.sku_id = s.sku_id JOIN totals o ON o.sku_id = s.other_sku_id
QUALIFY rank <= 5
