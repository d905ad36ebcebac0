-- uses: views sold_lines
SELECT stat_day, sku_id, count(is_display) AS display_ct, count(is_view) AS view_ct,
       count(DISTINCT order_id) AS order_ct,
       CAST(coalesce(sum(sku_num), 0) AS BIGINT) AS units,
       CAST(coalesce(sum(split_total_amount), 0) AS DECIMAL(26, 2)) AS order_amount,
       CAST(coalesce(sum(split_total_amount) FILTER (paid), 0) AS DECIMAL(26, 2)) AS paid_amount
FROM (
    SELECT visit_day AS stat_day, unnest(displays).item AS sku_id, true AS is_display FROM views
    UNION ALL BY NAME
    SELECT visit_day AS stat_day, item AS sku_id, true AS is_view FROM views WHERE page_id = 'item'
    UNION ALL BY NAME
    SELECT order_day AS stat_day, CAST(sku_id AS VARCHAR) AS sku_id, order_id, sku_num, split_total_amount, paid
    FROM sold_lines
)
WHERE sku_id IS NOT NULL
GROUP BY stat_day, sku_id
