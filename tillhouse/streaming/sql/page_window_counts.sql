SELECT CAST(opens AS VARCHAR) AS stt, CAST(opens + INTERVAL 10 SECOND AS VARCHAR) AS edt, page_id, count(*) AS pv_ct
FROM (
    SELECT page.page_id, time_bucket(INTERVAL 10 SECOND, epoch_ms(ts + 28800000)) AS opens
    FROM dwd_page_log
    WHERE page IS NOT NULL AND ts IS NOT NULL
)
GROUP BY opens, page_id
