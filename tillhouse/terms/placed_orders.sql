-- uses: timed_facts
placed_orders AS (
    SELECT *, CAST(created AS DATE) AS order_day,
           EXISTS (
               SELECT 1 FROM payment_rows p
               WHERE p.order_id = o.id AND date_diff('second', o.created, p.created) BETWEEN -5 AND 1800
           ) AS paid
    FROM each_order o
    WHERE created IS NOT NULL
)
