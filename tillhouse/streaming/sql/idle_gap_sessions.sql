-- uses: views
SELECT mid, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS view_ct, count(*) FILTER (is_entry) AS entry_ct,
       CAST(coalesce(sum(during_time), 0) AS BIGINT) AS dur_sum
FROM (
    SELECT *, count(*) FILTER (pause_ms > 1800000) OVER (PARTITION BY mid ORDER BY ts, seq) AS visit_no
    FROM (SELECT *, ts - lag(ts) OVER (PARTITION BY mid ORDER BY ts, seq) AS pause_ms FROM views)
)
GROUP BY mid, visit_no
