-- uses: placed_orders
SELECT id AS order_id, user_id, total_amount, create_time, CAST(created + INTERVAL 1800 SECOND AS VARCHAR) AS deadline
FROM placed_orders
WHERE NOT paid
