-- uses: timed_facts
SELECT l.id AS detail_id, order_id, CAST(o.created AS DATE) AS order_day,
       date_diff('second', o.created, l.created) AS gap_s, CAST(l.created AS DATE) = order_day AS same_day,
       abs(gap_s) <= 5 AS within_5s, split_total_amount
FROM each_line l JOIN each_order o ON o.id = order_id
WHERE same_day OR within_5s
