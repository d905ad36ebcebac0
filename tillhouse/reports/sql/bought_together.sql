WITH items AS (
    SELECT *, count(*) OVER (PARTITION BY sku_id) AS basket_ct
    FROM (SELECT DISTINCT order_id, sku_id FROM dwd_order_detail WHERE order_id IS NOT NULL AND sku_id IS NOT NULL)
)
SELECT a.sku_id, CAST(row_number() OVER (PARTITION BY a.sku_id ORDER BY count(*) DESC, b.sku_id) AS INTEGER) AS place,
       b.sku_id AS other_sku_id, count(*) AS pair_ct, count(*) / a.basket_ct AS confidence,
       confidence * (SELECT count(DISTINCT order_id) FROM items) / b.basket_ct AS lift
FROM items a JOIN items b ON a.order_id = b.order_id AND a.sku_id <> b.sku_id
GROUP BY a.sku_id, b.sku_id, a.basket_ct, b.basket_ct
HAVING count(*) >= 2
QUALIFY place <= 5
