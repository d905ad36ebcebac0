-- uses: timed_facts typed_dimensions
wide_orders AS (
    SELECT l.id AS detail_id, l.order_id, l.sku_id, l.order_price, l.sku_num,
           CASE WHEN s.id IS NULL THEN l.sku_name ELSE s.sku_name END AS sku_name,
           o.province_id, o.order_status, o.user_id, o.total_amount, o.activity_reduce_amount,
           o.coupon_reduce_amount, o.original_total_amount, o.feight_fee,
           l.split_activity_amount, l.split_coupon_amount, l.split_total_amount,
           o.expire_time, o.create_time, o.operate_time,
           strftime(o.created, '%Y-%m-%d') AS create_date, strftime(o.created, '%H') AS create_hour,
           p.name AS province_name, p.area_code AS province_area_code, p.iso_code AS province_iso_code,
           p.iso_3166_2 AS province_3166_2_code, u.age AS user_age, u.gender AS user_gender,
           s.spu_id, s.tm_id, s.category3_id, b.tm_name, c.name AS category3_name
    FROM line_rows l
    JOIN order_rows o ON l.order_id = o.id AND abs(date_diff('second', o.created, l.created)) <= 5
    LEFT JOIN users u ON u.id = CAST(o.user_id AS VARCHAR)
    LEFT JOIN dim_base_province p ON p.id = CAST(o.province_id AS VARCHAR)
    LEFT JOIN skus s ON s.id = CAST(l.sku_id AS VARCHAR)
    LEFT JOIN dim_base_trademark b ON b.id = CAST(s.tm_id AS VARCHAR)
    LEFT JOIN dim_base_category3 c ON c.id = CAST(s.category3_id AS VARCHAR)
)
