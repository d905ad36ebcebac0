-- uses: timed_facts
WITH sums AS (
    SELECT order_id, count(*) AS lines, sum(CAST(order_price AS DECIMAL(19, 2)) * sku_num) AS list_value,
           sum(split_activity_amount) AS activity, sum(split_coupon_amount) AS coupon, sum(split_total_amount) AS net
    FROM each_line
    GROUP BY order_id
)
SELECT id AS order_id, check_name, coalesce(lines, 0) AS line_ct, CAST(coalesce(said, 0) AS DECIMAL(16, 2)) AS stated,
       CAST(coalesce(summed, 0) AS DECIMAL(38, 2)) AS computed
FROM (
    SELECT id, lines, unnest(['original', 'activity', 'coupon', 'total']) AS check_name,
           unnest([original_total_amount, activity_reduce_amount, coupon_reduce_amount, total_amount]) AS said,
           unnest([list_value, activity, coupon, coalesce(net, 0) + coalesce(feight_fee, 0)]) AS summed
    FROM each_order LEFT JOIN sums ON order_id = id
)
WHERE stated <> computed
