-- uses: changes
SELECT seq, row_id AS id,
       try_cast(regexp_extract(cells['order_id'], '^-?[0-9]+$') AS BIGINT) AS order_id,
       try_cast(regexp_extract(cells['user_id'], '^-?[0-9]+$') AS BIGINT) AS user_id,
       try_cast(cells['total_amount'] AS DECIMAL(16, 2)) AS total_amount,
       cells['subject'] AS subject, cells['payment_type'] AS payment_type, cells['create_time'] AS create_time,
       cells['callback_time'] AS callback_time
FROM changes
WHERE source_table = 'payment_info' AND operate_type = 'insert'
