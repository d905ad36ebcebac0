-- uses: changes
WITH steps AS (
    SELECT DISTINCT id, CAST(NULL AS BIGINT) AS seq, 'insert' AS operate_type,
           map {'order_status': order_status, 'user_id': CAST(user_id AS VARCHAR),
                'total_amount': CAST(total_amount AS VARCHAR), 'create_time': create_time,
                'operate_time': operate_time} AS cells
    FROM dwd_order_info
    UNION ALL
    SELECT row_id, seq, operate_type, cells
    FROM changes
    WHERE source_table = 'order_info' AND row_id IS NOT NULL AND operate_type IN ('insert', 'update', 'delete')
),
after_last_delete AS (
    SELECT * FROM steps
    QUALIFY NOT bool_or(operate_type = 'delete') OVER (PARTITION BY id ORDER BY seq DESC NULLS LAST)
)
SELECT id, state['order_status'] AS order_status,
       try_cast(regexp_extract(state['user_id'], '^-?[0-9]+$') AS BIGINT) AS user_id,
       try_cast(state['total_amount'] AS DECIMAL(16, 2)) AS total_amount,
       state['create_time'] AS create_time, state['operate_time'] AS operate_time
FROM (
    SELECT id, list_reduce(list(cells ORDER BY seq NULLS FIRST), lambda a, b: map_concat(a, b)) AS state
    FROM after_last_delete
    GROUP BY id
)
