-- uses: changes
SELECT DISTINCT *, 'stored' AS origin FROM dwd_order_detail
UNION ALL
SELECT row_id,
       try_cast(regexp_extract(cells['order_id'], '^-?[0-9]+$') AS BIGINT),
       try_cast(regexp_extract(cells['sku_id'], '^-?[0-9]+$') AS BIGINT),
       try_cast(cells['order_price'] AS DECIMAL(16, 2)),
       try_cast(regexp_extract(cells['sku_num'], '^-?[0-9]+$') AS BIGINT),
       cells['sku_name'], cells['create_time'],
       try_cast(cells['split_total_amount'] AS DECIMAL(16, 2)),
       try_cast(cells['split_activity_amount'] AS DECIMAL(16, 2)),
       try_cast(cells['split_coupon_amount'] AS DECIMAL(16, 2)),
       'feed'
FROM changes
WHERE source_table = 'order_detail' AND operate_type = 'insert' AND row_id IS NOT NULL
  AND row_id NOT IN (SELECT id FROM dwd_order_detail)
QUALIFY seq = min(seq) OVER (PARTITION BY row_id)
