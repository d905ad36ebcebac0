-- uses: timed_facts
SELECT order_id, l.id AS detail_id, o.create_time, date_diff('second', o.created, l.created) AS gap_s, user_id, sku_id,
       split_total_amount
FROM line_rows l JOIN order_rows o ON o.id = order_id
WHERE abs(gap_s) <= 5
