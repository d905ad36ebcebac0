-- Builds on whichever "views" is in scope.
flagged_views AS (
    SELECT *,
           lead(ts) OVER device - ts AS gap_ms,
           is_entry AND coalesce(lead(ts) OVER device - ts >= 10000, true) AS is_bounce,
           is_entry AND seq = min(seq) FILTER (is_entry) OVER (PARTITION BY mid, visit_day) AS is_unique_visit
    FROM views
    WINDOW device AS (PARTITION BY mid ORDER BY ts, seq)
)
