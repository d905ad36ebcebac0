-- uses: typed_dimensions
SELECT o.id, user_id, province_id, u.id IS NOT NULL AS user_found, u.age AS user_age, u.gender AS user_gender,
       p.name AS province_name, p.area_code AS province_area_code, p.iso_code AS province_iso_code,
       p.iso_3166_2 AS province_3166_2_code
FROM dwd_order_info o
LEFT JOIN users u ON u.id = CAST(user_id AS VARCHAR)
LEFT JOIN dim_base_province p ON p.id = CAST(province_id AS VARCHAR)
