-- uses: sold_lines typed_dimensions
WITH totals AS (
    SELECT ['both', 'category', 'brand', 'all'][grouping(category3_id, tm_id) + 1] AS grain, category3_id, tm_id,
           count(*) AS line_ct, count(DISTINCT order_id) AS order_ct,
           CAST(coalesce(sum(split_total_amount), 0) AS DECIMAL(26, 2)) AS revenue
    FROM sold_lines LEFT JOIN skus ON skus.id = CAST(sku_id AS VARCHAR)
    WHERE paid
    GROUP BY CUBE (category3_id, tm_id)
)
SELECT grain, category3_id, tm_id, c.name AS category3_name, b.tm_name, line_ct, order_ct, revenue
FROM totals
LEFT JOIN dim_base_category3 c ON c.id = CAST(category3_id AS VARCHAR)
LEFT JOIN dim_base_trademark b ON b.id = CAST(tm_id AS VARCHAR)
