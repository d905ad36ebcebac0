-- uses: views
WITH followed AS (
    SELECT page_id, displays,
           lead(CASE WHEN page_id = 'item' AND NOT is_entry THEN item END) OVER (PARTITION BY mid ORDER BY ts, seq)
               AS opened
    FROM views
)
SELECT page_id, shown.pos, count(*) AS display_ct, count(*) FILTER (shown.item = opened) AS click_ct,
       click_ct / display_ct AS click_rate
FROM (SELECT page_id, opened, unnest(displays) AS shown FROM followed)
GROUP BY page_id, shown.pos
