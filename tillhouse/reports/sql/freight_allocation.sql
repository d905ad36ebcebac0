-- uses: sold_lines
WITH weighed AS (
    SELECT *, CAST(feight_fee * 100 AS HUGEINT) AS fee,
           CASE WHEN max(split_total_amount) OVER (PARTITION BY order_id) > 0
                THEN CAST(greatest(split_total_amount, 0) * 100 AS HUGEINT) ELSE 1 END AS weight
    FROM sold_lines
),
summed AS (
    SELECT *, sum(weight) OVER (PARTITION BY order_id ORDER BY detail_id) AS so_far,
           sum(weight) OVER (PARTITION BY order_id) AS whole
    FROM weighed
)
SELECT detail_id, order_id, feight_fee,
       CAST(CAST(fee * so_far // whole - fee * (so_far - weight) // whole AS BIGINT) * 0.01 AS DECIMAL(16, 2))
           AS split_feight_fee
FROM summed
