-- uses: views
session_views AS (
    SELECT *, count(*) FILTER (is_entry OR view_no = 1) OVER (PARTITION BY mid ORDER BY view_no) AS session_no
    FROM (SELECT *, row_number() OVER (PARTITION BY mid ORDER BY ts, seq) AS view_no FROM views)
)
