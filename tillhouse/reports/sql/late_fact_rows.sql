-- uses: changes
SELECT seq, source_table, cells['id'] AS row_id, cells['create_time'] AS create_time,
       date_diff('second', created, max(created) OVER (PARTITION BY source_table ORDER BY seq)) AS lag_s
FROM (
    SELECT *,
           try_strptime(regexp_extract(cells['create_time'], '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d$'), '%Y-%m-%d %H:%M:%S')
               AS created
    FROM changes
    WHERE source_table IN ('order_info', 'order_detail', 'payment_info') AND operate_type = 'insert'
)
QUALIFY lag_s > if(source_table = 'payment_info', 3, 0)
