-- uses: views
SELECT CAST(opens AS VARCHAR) AS stt, CAST(opens + INTERVAL 1 HOUR AS VARCHAR) AS edt,
       CAST(row_number() OVER (PARTITION BY opens ORDER BY count(*) DESC, item) AS INTEGER) AS place,
       item, count(*) AS view_ct
FROM (
    SELECT item, time_bucket(INTERVAL 10 MINUTE, local_time) - to_minutes(unnest(range(0, 60, 10))) AS opens
    FROM views
    WHERE page_id = 'item' AND item IS NOT NULL
)
GROUP BY opens, item
QUALIFY place <= 5
