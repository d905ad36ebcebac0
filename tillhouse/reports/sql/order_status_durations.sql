-- uses: changes
WITH sightings AS (
    SELECT id, order_status AS status, create_time AS moment FROM dwd_order_info
    UNION ALL
    SELECT row_id, cells['order_status'], cells[if(operate_type = 'update', 'operate_time', 'create_time')]
    FROM changes
    WHERE source_table = 'order_info' AND operate_type IN ('insert', 'update') AND row_id IS NOT NULL
),
reached AS (
    SELECT id, status,
           min(try_strptime(regexp_extract(moment, '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d$'), '%Y-%m-%d %H:%M:%S')) AS since
    FROM sightings
    WHERE status IS NOT NULL
    GROUP BY id, status
    HAVING since IS NOT NULL
),
steps AS (
    SELECT status AS from_status, lead(status) OVER life AS to_status,
           date_diff('second', since, lead(since) OVER life) AS took_s
    FROM reached
    WINDOW life AS (PARTITION BY id ORDER BY since, status)
)
SELECT from_status, to_status, count(*) AS order_ct, avg(took_s) AS mean_s, median(took_s) AS median_s,
       max(took_s) AS max_s
FROM steps
WHERE to_status IS NOT NULL
GROUP BY from_status, to_status
