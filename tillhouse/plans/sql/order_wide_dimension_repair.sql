-- uses: wide_orders updated_dimensions
-- "users" and "skus" are the dimensions before the change feed, the dim_ names those after it.
WITH compared AS (
    SELECT w, u, s,
           u.id IS NOT NULL AND u.id NOT IN (SELECT id FROM users) AS user_repaired,
           s.id IS NOT NULL AND s.id NOT IN (SELECT id FROM skus) AS sku_repaired,
           CAST(try_strptime(regexp_extract(u.birthday, '^\d{4}-\d\d-\d\d$'), '%Y-%m-%d') AS DATE) AS born,
           try_cast(regexp_extract(s.spu_id, '^-?[0-9]+$') AS BIGINT) AS family,
           try_cast(regexp_extract(s.tm_id, '^-?[0-9]+$') AS BIGINT) AS brand,
           try_cast(regexp_extract(s.category3_id, '^-?[0-9]+$') AS BIGINT) AS category
    FROM (SELECT DISTINCT * FROM wide_orders) w
    LEFT JOIN dim_user_info u ON u.id = CAST(w.user_id AS VARCHAR)
    LEFT JOIN dim_sku_info s ON s.id = CAST(w.sku_id AS VARCHAR)
)
SELECT w.detail_id, w.order_id, user_repaired, sku_repaired,
       if(user_repaired, u.gender, w.user_gender) AS user_gender,
       if(user_repaired, CAST(trunc((DATE '2024-02-01' - born) / 365) AS INTEGER), w.user_age) AS user_age,
       if(sku_repaired, s.sku_name, w.sku_name) AS sku_name,
       if(sku_repaired, family, w.spu_id) AS spu_id,
       if(sku_repaired, brand, w.tm_id) AS tm_id,
       if(sku_repaired, category, w.category3_id) AS category3_id,
       if(sku_repaired, b.tm_name, w.tm_name) AS tm_name,
       if(sku_repaired, c.name, w.category3_name) AS category3_name
FROM compared
LEFT JOIN dim_base_trademark b ON b.id = CAST(brand AS VARCHAR)
LEFT JOIN dim_base_category3 c ON c.id = CAST(category AS VARCHAR)
WHERE user_repaired OR sku_repaired
