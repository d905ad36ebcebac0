-- uses: sold_lines changes
WITH versions AS (
    SELECT source_table, row_id, arg_max(cells, seq) AS cells FROM changes WHERE change_type = 'update' GROUP BY ALL
),
filled AS (
    SELECT detail_id, order_id,
           coalesce(order_status, o.cells['order_status']) AS order_status,
           coalesce(user_id, try_cast(regexp_extract(o.cells['user_id'], '^-?[0-9]+$') AS BIGINT)) AS user_id,
           coalesce(total_amount, try_cast(o.cells['total_amount'] AS DECIMAL(16, 2))) AS total_amount,
           coalesce(activity_reduce_amount, try_cast(o.cells['activity_reduce_amount'] AS DECIMAL(16, 2)))
               AS activity_reduce_amount,
           coalesce(coupon_reduce_amount, try_cast(o.cells['coupon_reduce_amount'] AS DECIMAL(16, 2)))
               AS coupon_reduce_amount,
           coalesce(original_total_amount, try_cast(o.cells['original_total_amount'] AS DECIMAL(16, 2)))
               AS original_total_amount,
           coalesce(feight_fee, try_cast(o.cells['feight_fee'] AS DECIMAL(16, 2))) AS feight_fee,
           coalesce(sku_id, try_cast(regexp_extract(l.cells['sku_id'], '^-?[0-9]+$') AS BIGINT)) AS sku_id,
           coalesce(sku_name, l.cells['sku_name']) AS sku_name,
           coalesce(order_price, try_cast(l.cells['order_price'] AS DECIMAL(16, 2))) AS order_price,
           coalesce(sku_num, try_cast(regexp_extract(l.cells['sku_num'], '^-?[0-9]+$') AS BIGINT)) AS sku_num,
           list_count([s.order_status, s.sku_name])
               + list_count([s.user_id, s.total_amount, s.activity_reduce_amount, s.coupon_reduce_amount,
                             s.original_total_amount, s.feight_fee, s.sku_id, s.order_price, s.sku_num]) AS stored_ct
    FROM sold_lines s
    LEFT JOIN versions o ON o.source_table = 'order_info' AND o.row_id = order_id
    LEFT JOIN versions l ON l.source_table = 'order_detail' AND l.row_id = detail_id
)
SELECT * EXCLUDE (stored_ct),
       CAST(
           list_count([order_status, sku_name])
           + list_count([user_id, total_amount, activity_reduce_amount, coupon_reduce_amount, original_total_amount,
                         feight_fee, sku_id, order_price, sku_num]) - stored_ct AS INTEGER
       ) AS filled_ct
FROM filled
