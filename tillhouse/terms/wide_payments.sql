-- uses: wide_orders
wide_payments AS (
    SELECT p.id AS payment_id, p.subject, p.payment_type, p.create_time AS payment_create_time, p.callback_time,
           w.* EXCLUDE (expire_time, operate_time, create_date, create_hour)
               REPLACE (p.user_id AS user_id, p.total_amount AS total_amount)
               RENAME (create_time AS order_create_time)
    FROM payment_rows p JOIN wide_orders w ON p.order_id = w.order_id
    WHERE date_diff('second', try_cast(w.create_time AS TIMESTAMP), p.created) BETWEEN -5 AND 1800
)
