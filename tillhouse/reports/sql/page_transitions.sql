-- uses: session_views
SELECT visit_day, from_page, to_page, is_exit, count(*) AS move_ct, count(DISTINCT mid) AS device_ct,
       count(*) / sum(count(*)) OVER (PARTITION BY visit_day, from_page) AS move_share
FROM (
    SELECT visit_day, mid, page_id AS from_page, lead(page_id) OVER visit AS to_page,
           lead(seq) OVER visit IS NULL AS is_exit
    FROM session_views
    WINDOW visit AS (PARTITION BY mid, session_no ORDER BY view_no)
)
GROUP BY visit_day, from_page, to_page, is_exit
