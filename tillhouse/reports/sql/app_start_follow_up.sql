-- uses: records
WITH followed AS (
    SELECT *, CASE WHEN NOT lead(is_start) OVER device THEN lead(ts) OVER device - ts END AS wait_ms
    FROM records
    WINDOW device AS (PARTITION BY mid ORDER BY ts, seq)
)
SELECT vc, start_entry, count(*) AS start_ct, count(*) FILTER (wait_ms < 10000) AS followed_ct,
       avg(wait_ms) FILTER (wait_ms < 10000) AS mean_wait_ms, avg(loading_time) AS mean_loading_ms
FROM followed
WHERE is_start
GROUP BY vc, start_entry
