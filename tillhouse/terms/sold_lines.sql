-- uses: placed_orders
sold_lines AS (
    SELECT l.id AS detail_id, l.* EXCLUDE (id, create_time, created), o.* EXCLUDE (id)
    FROM each_line l JOIN placed_orders o ON l.order_id = o.id
    WHERE abs(date_diff('second', o.created, l.created)) <= 5
)
