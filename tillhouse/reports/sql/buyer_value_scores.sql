-- uses: placed_orders
SELECT *,
       CAST(1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER () AS INTEGER) AS r_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY order_ct) - 1) // count(*) OVER () AS INTEGER) AS f_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY amount) - 1) // count(*) OVER () AS INTEGER) AS m_score
FROM (
    SELECT user_id, CAST(DATE '2024-02-01' - max(order_day) AS INTEGER) AS recency_days, count(*) AS order_ct,
           CAST(coalesce(sum(total_amount), 0) AS DECIMAL(26, 2)) AS amount
    FROM placed_orders
    WHERE paid AND user_id IS NOT NULL
    GROUP BY user_id
)
