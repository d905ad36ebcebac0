-- uses: views
WITH counts AS (
    SELECT ch, time_bucket(INTERVAL 10 MINUTE, local_time) AS opens, count(*) AS pv_ct FROM views GROUP BY ALL
),
slots AS (
    SELECT ch, unnest((SELECT list(DISTINCT visit_day) FROM views)) + time_of_day AS opens, 0 AS pv_ct
    FROM (SELECT DISTINCT ch, CAST(opens AS TIME) AS time_of_day FROM counts)
),
series AS (
    SELECT ch, opens, max(pv_ct) AS pv_ct, median(max(pv_ct)) OVER (PARTITION BY ch, CAST(opens AS TIME)) AS usual
    FROM (FROM counts UNION ALL FROM slots)
    GROUP BY ch, opens
)
SELECT *, (pv_ct - usual) / greatest(spread, sqrt(usual), 1) AS score
FROM (
    SELECT ch, CAST(opens AS VARCHAR) AS stt, pv_ct, usual,
           median(abs(pv_ct - usual)) OVER (PARTITION BY ch, CAST(opens AS TIME)) AS spread
    FROM series
)
WHERE pv_ct >= 20 AND score > 6
