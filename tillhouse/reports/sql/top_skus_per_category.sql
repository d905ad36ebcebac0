-- uses: sold_lines typed_dimensions
SELECT order_day, category3_id,
       CAST(row_number() OVER (PARTITION BY order_day, category3_id ORDER BY amount DESC, sku_id) AS INTEGER) AS place,
       sku_id, sku_name, units, amount
FROM (
    SELECT order_day, category3_id, sku_id, skus.sku_name, CAST(coalesce(sum(sku_num), 0) AS BIGINT) AS units,
           CAST(coalesce(sum(split_total_amount), 0) AS DECIMAL(26, 2)) AS amount
    FROM sold_lines JOIN skus ON skus.id = CAST(sku_id AS VARCHAR)
    WHERE category3_id IS NOT NULL
    GROUP BY ALL
)
QUALIFY place <= 5
