-- uses: wide_orders
SELECT create_date, count(*) AS line_ct, count(DISTINCT order_id) AS order_ct,
       CAST(coalesce(sum(split_total_amount), 0) AS DECIMAL(26, 2)) AS amount,
       count(*) - count(user_age) AS no_age_ct, count(*) - count(province_name) AS no_province_ct,
       count(*) - count(tm_name) AS no_brand_ct, count(*) - count(category3_name) AS no_category_ct
FROM (SELECT DISTINCT * FROM wide_orders)
GROUP BY create_date
