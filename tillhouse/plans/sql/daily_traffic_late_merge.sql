-- uses: views records
WITH arrived AS (
    SELECT *, row_number() OVER (ORDER BY feed, seq) AS arrival
    FROM (
        SELECT 0 AS feed, seq, mid, ts, visit_day, ch, is_entry, during_time FROM views
        UNION ALL
        SELECT 1, seq, mid, ts, visit_day, ch, coalesce(last_page_id, '') = '', during_time
        FROM records
        WHERE has_page AND NOT is_start
    )
),
checked AS (
    SELECT *,
           arrival = min(arrival) FILTER (is_entry) OVER (PARTITION BY mid, visit_day) AS is_unique_visit,
           is_entry AND coalesce(lead(ts) OVER (PARTITION BY mid ORDER BY ts, arrival) - ts >= 10000, true) AS is_bounce
    FROM arrived
)
SELECT visit_day, ch, count(*) AS pv_ct, count(*) FILTER (is_entry) AS sv_ct,
       count(*) FILTER (is_unique_visit) AS uv_ct, count(*) FILTER (is_bounce) AS uj_ct,
       CAST(coalesce(sum(during_time), 0) AS BIGINT) AS dur_sum
FROM checked
GROUP BY visit_day, ch
