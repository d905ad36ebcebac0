-- uses: timed_facts
WITH sold_skus AS (SELECT s.* FROM each_line JOIN dim_sku_info s ON s.id = CAST(sku_id AS VARCHAR)),
lookups (dim_table, missing_key, is_found) AS (
    SELECT 'dim_user_info', CAST(user_id AS VARCHAR) AS wanted, wanted IN (SELECT id FROM dim_user_info) FROM each_order
    UNION ALL
    SELECT 'dim_base_province', CAST(province_id AS VARCHAR) AS wanted, wanted IN (SELECT id FROM dim_base_province)
    FROM each_order
    UNION ALL
    SELECT 'dim_sku_info', CAST(sku_id AS VARCHAR) AS wanted, wanted IN (SELECT id FROM dim_sku_info) FROM each_line
    UNION ALL
    SELECT 'dim_base_trademark', tm_id, tm_id IN (SELECT id FROM dim_base_trademark) FROM sold_skus
    UNION ALL
    SELECT 'dim_base_category3', category3_id, category3_id IN (SELECT id FROM dim_base_category3) FROM sold_skus
)
SELECT dim_table, missing_key, count(*) AS fact_ct, count(*) / lookup_ct AS miss_share
FROM (SELECT *, count(*) OVER (PARTITION BY dim_table) AS lookup_ct FROM lookups)
WHERE is_found IS NOT TRUE
GROUP BY dim_table, missing_key, lookup_ct
