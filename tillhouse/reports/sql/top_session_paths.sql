-- uses: session_views
WITH steps AS (
    SELECT *, coalesce(nullif(page_id, ''), '?') AS name FROM session_views
    QUALIFY name IS DISTINCT FROM lag(name) OVER (PARTITION BY mid, session_no ORDER BY view_no)
),
sessions AS (
    SELECT first(ch ORDER BY view_no) AS ch, string_agg(name, '>' ORDER BY view_no) AS page_path
    FROM steps
    GROUP BY mid, session_no
)
SELECT ch, CAST(row_number() OVER (PARTITION BY ch ORDER BY count(*) DESC, page_path) AS INTEGER) AS place, page_path,
       count(*) AS session_ct, count(*) / sum(count(*)) OVER (PARTITION BY ch) AS session_share
FROM sessions
GROUP BY ch, page_path
QUALIFY place <= 20
