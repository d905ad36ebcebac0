-- uses: timed_facts
SELECT detail_id, order_id,
       CASE WHEN NOT has_order THEN 'no_order' WHEN gap_s IS NULL THEN 'bad_time'
            WHEN gap_s < -5 THEN 'too_early' WHEN gap_s > 5 THEN 'too_late' END AS reason,
       gap_s, split_total_amount
FROM (
    SELECT l.id AS detail_id, order_id, o.id IS NOT NULL AS has_order,
           date_diff('second', o.created, l.created) AS gap_s, split_total_amount
    FROM each_line l LEFT JOIN each_order o ON o.id = order_id
)
WHERE reason IS NOT NULL
