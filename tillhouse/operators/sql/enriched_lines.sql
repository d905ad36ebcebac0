-- uses: typed_dimensions
SELECT l.id, sku_id, if(s.id IS NULL, l.sku_name, s.sku_name) AS sku_name, s.id IS NOT NULL AS sku_found,
       spu_id, tm_id, category3_id, b.tm_name, c.name AS category3_name
FROM dwd_order_detail l
LEFT JOIN skus s ON s.id = CAST(sku_id AS VARCHAR)
LEFT JOIN dim_base_trademark b ON b.id = CAST(tm_id AS VARCHAR)
LEFT JOIN dim_base_category3 c ON c.id = CAST(category3_id AS VARCHAR)
