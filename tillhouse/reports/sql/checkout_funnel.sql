-- uses: session_views
WITH sessions AS (
    SELECT first(visit_day ORDER BY view_no) AS visit_day, first(ch ORDER BY view_no) AS ch,
           first(is_new ORDER BY view_no) AS is_new,
           string_agg(list_position(['item', 'cart', 'checkout', 'pay'], page_id), '' ORDER BY view_no) AS stages
    FROM session_views
    GROUP BY mid, session_no
)
SELECT visit_day, ch, is_new, count(*) AS session_ct, count(*) FILTER (stages LIKE '%1%') AS item_ct,
       count(*) FILTER (stages LIKE '%1%2%') AS cart_ct, count(*) FILTER (stages LIKE '%1%2%3%') AS checkout_ct,
       count(*) FILTER (stages LIKE '%1%2%3%4%') AS pay_ct
FROM sessions
GROUP BY visit_day, ch, is_new
