-- uses: views
WITH replayed AS (
    SELECT visit_day, time_bucket(INTERVAL 10 SECOND, local_time) AS opens,
           max(local_time) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest
    FROM views
),
checked AS (
    SELECT *, newest >= opens + to_seconds(10 + allowance_s) AS is_dropped
    FROM (SELECT *, unnest([0, 3, 10, 60, 3600]) AS allowance_s FROM replayed)
)
SELECT allowance_s, visit_day, count(*) AS view_ct, count(*) FILTER (is_dropped) AS dropped_ct,
       count(DISTINCT opens) FILTER (is_dropped) AS window_ct
FROM checked
GROUP BY allowance_s, visit_day
