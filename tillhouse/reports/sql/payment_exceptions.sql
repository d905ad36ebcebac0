-- uses: timed_facts
SELECT * FROM (
    SELECT p.id AS payment_id,
           unnest(if(o.id IS NULL, ['no_order'], [
               CASE WHEN p.created IS NULL OR o.created IS NULL THEN 'bad_time' END,
               CASE WHEN p.created < o.created - INTERVAL 5 SECOND THEN 'too_early' END,
               CASE WHEN p.created > o.created + INTERVAL 1800 SECOND THEN 'too_late' END,
               CASE WHEN p.total_amount <> o.total_amount THEN 'amount_differs' END,
               CASE WHEN p.user_id <> o.user_id THEN 'other_user' END,
               CASE WHEN p.id > p.first_id THEN 'paid_again' END,
               CASE WHEN p.confirmed IS NULL THEN 'no_callback' END
           ])) AS problem,
           p.order_id, p.total_amount
    FROM (
        SELECT *, min(id) OVER (PARTITION BY order_id) AS first_id,
               try_strptime(regexp_extract(callback_time, '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d$'), '%Y-%m-%d %H:%M:%S')
                   AS confirmed
        FROM each_payment
    ) p
    LEFT JOIN each_order o ON o.id = p.order_id
)
WHERE problem IS NOT NULL
