-- uses: placed_orders typed_dimensions
SELECT province_id, gender, CASE WHEN born <= DATE '2024-02-01' THEN age // 10 * 10 END AS age_band,
       p.name AS province_name, count(*) AS order_ct, count(DISTINCT user_id) AS buyer_ct,
       count(*) FILTER (paid) AS paid_ct, CAST(coalesce(sum(total_amount), 0) AS DECIMAL(26, 2)) AS amount
FROM placed_orders
LEFT JOIN users ON users.id = CAST(user_id AS VARCHAR)
LEFT JOIN dim_base_province p ON p.id = CAST(province_id AS VARCHAR)
GROUP BY ALL
