-- uses: views placed_orders
SELECT id AS order_id, user_id, total_amount, seq AS entry_seq, ch, page_id AS landing_page, order_ms - ts AS lead_ms
FROM (SELECT *, epoch_ms(created) - 28800000 AS order_ms FROM placed_orders)
LEFT JOIN (FROM views WHERE is_entry) ON uid = CAST(user_id AS VARCHAR) AND ts BETWEEN order_ms - 86400000 AND order_ms
QUALIFY row_number() OVER (PARTITION BY id ORDER BY ts DESC, seq DESC) = 1
