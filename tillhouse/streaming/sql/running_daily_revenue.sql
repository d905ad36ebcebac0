-- uses: timed_facts
SELECT CAST(created AS DATE) AS pay_day, payment_type, count(*) AS payment_ct, count(DISTINCT user_id) AS payer_ct,
       CAST(coalesce(sum(total_amount), 0) AS DECIMAL(26, 2)) AS amount, max(create_time) AS last_time
FROM each_payment
WHERE created IS NOT NULL
GROUP BY pay_day, payment_type
