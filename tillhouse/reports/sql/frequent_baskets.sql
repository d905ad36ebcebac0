WITH items AS (
    SELECT DISTINCT order_id, sku_id FROM dwd_order_detail WHERE order_id IS NOT NULL AND sku_id IS NOT NULL
),
twos AS (
    SELECT order_id, [a.sku_id, b.sku_id] AS bundle FROM items a JOIN items b USING (order_id)
    WHERE b.sku_id > a.sku_id
    QUALIFY count(*) OVER (PARTITION BY a.sku_id, b.sku_id) >= 5
),
threes AS (
    SELECT order_id, list_append(bundle, sku_id) AS bundle FROM twos JOIN items USING (order_id)
    WHERE sku_id > twos.bundle[-1]
    QUALIFY count(*) OVER (PARTITION BY twos.bundle, sku_id) >= 5
),
fours AS (
    SELECT order_id, list_append(bundle, sku_id) AS bundle FROM threes JOIN items USING (order_id)
    WHERE sku_id > threes.bundle[-1]
    QUALIFY count(*) OVER (PARTITION BY threes.bundle, sku_id) >= 5
)
SELECT array_to_string(bundle, ',') AS sku_ids, CAST(len(bundle) AS INTEGER) AS set_size, count(*) AS basket_ct
FROM (FROM twos UNION ALL FROM threes UNION ALL FROM fours)
GROUP BY bundle
