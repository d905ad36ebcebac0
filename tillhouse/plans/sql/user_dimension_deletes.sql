-- uses: routed
WITH steps AS (
    SELECT id, CAST(NULL AS BIGINT) AS seq, 'insert' AS operate_type,
           map {'birthday': birthday, 'gender': gender} AS cells
    FROM dim_user_info
    UNION ALL
    SELECT sent_cells['id'], seq, operate_type, cells
    FROM routed
    WHERE sink_type = 'hbase' AND lower(sink_table) = 'dim_user_info' AND sent_cells['id'] IS NOT NULL
),
after_last_delete AS (
    SELECT * FROM steps
    QUALIFY NOT bool_or(operate_type = 'delete') OVER (PARTITION BY id ORDER BY seq DESC NULLS LAST)
)
SELECT id, state['birthday'] AS birthday, state['gender'] AS gender
FROM (
    SELECT id, list_reduce(list(cells ORDER BY seq NULLS FIRST), lambda a, b: map_concat(a, b)) AS state
    FROM after_last_delete
    GROUP BY id
)
