-- uses: session_views
SELECT mid, session_no, min(ts) AS start_ts, max(ts) AS end_ts, first(ch ORDER BY view_no) AS ch,
       first(page_id ORDER BY view_no) AS landing_page, last(page_id ORDER BY view_no) AS exit_page,
       bool_or(is_entry) AS has_entry, count(*) AS view_ct, CAST(coalesce(sum(during_time), 0) AS BIGINT) AS dur_sum
FROM session_views
GROUP BY mid, session_no
