-- uses: routed
-- From here on, the fact topics' names mean what the change feed sends to them.
dwd_order_info AS (
    SELECT try_cast(regexp_extract(cells['id'], '^-?[0-9]+$') AS BIGINT) AS id,
           try_cast(regexp_extract(cells['province_id'], '^-?[0-9]+$') AS BIGINT) AS province_id,
           cells['order_status'] AS order_status,
           try_cast(regexp_extract(cells['user_id'], '^-?[0-9]+$') AS BIGINT) AS user_id,
           try_cast(cells['total_amount'] AS DECIMAL(16, 2)) AS total_amount,
           try_cast(cells['activity_reduce_amount'] AS DECIMAL(16, 2)) AS activity_reduce_amount,
           try_cast(cells['coupon_reduce_amount'] AS DECIMAL(16, 2)) AS coupon_reduce_amount,
           try_cast(cells['original_total_amount'] AS DECIMAL(16, 2)) AS original_total_amount,
           try_cast(cells['feight_fee'] AS DECIMAL(16, 2)) AS feight_fee,
           cells['expire_time'] AS expire_time, cells['create_time'] AS create_time,
           cells['operate_time'] AS operate_time
    FROM routed WHERE sink_type = 'kafka' AND sink_table = 'dwd_order_info'
),
dwd_order_detail AS (
    SELECT try_cast(regexp_extract(cells['id'], '^-?[0-9]+$') AS BIGINT) AS id,
           try_cast(regexp_extract(cells['order_id'], '^-?[0-9]+$') AS BIGINT) AS order_id,
           try_cast(regexp_extract(cells['sku_id'], '^-?[0-9]+$') AS BIGINT) AS sku_id,
           try_cast(cells['order_price'] AS DECIMAL(16, 2)) AS order_price,
           try_cast(regexp_extract(cells['sku_num'], '^-?[0-9]+$') AS BIGINT) AS sku_num,
           cells['sku_name'] AS sku_name, cells['create_time'] AS create_time,
           try_cast(cells['split_total_amount'] AS DECIMAL(16, 2)) AS split_total_amount,
           try_cast(cells['split_activity_amount'] AS DECIMAL(16, 2)) AS split_activity_amount,
           try_cast(cells['split_coupon_amount'] AS DECIMAL(16, 2)) AS split_coupon_amount
    FROM routed WHERE sink_type = 'kafka' AND sink_table = 'dwd_order_detail'
),
dwd_payment_info AS (
    SELECT try_cast(regexp_extract(cells['id'], '^-?[0-9]+$') AS BIGINT) AS id,
           try_cast(regexp_extract(cells['order_id'], '^-?[0-9]+$') AS BIGINT) AS order_id,
           try_cast(regexp_extract(cells['user_id'], '^-?[0-9]+$') AS BIGINT) AS user_id,
           try_cast(cells['total_amount'] AS DECIMAL(16, 2)) AS total_amount,
           cells['subject'] AS subject, cells['payment_type'] AS payment_type, cells['create_time'] AS create_time,
           cells['callback_time'] AS callback_time
    FROM routed WHERE sink_type = 'kafka' AND sink_table = 'dwd_payment_info'
)
