-- "created" is the local create_time, or null unless it is valid. Repeated rows stay.
order_rows AS (
    SELECT *, try_strptime(regexp_extract(create_time, '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d$'), '%Y-%m-%d %H:%M:%S')
           AS created
    FROM dwd_order_info
),
line_rows AS (
    SELECT *, try_strptime(regexp_extract(create_time, '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d$'), '%Y-%m-%d %H:%M:%S')
           AS created
    FROM dwd_order_detail
),
payment_rows AS (
    SELECT *, try_strptime(regexp_extract(create_time, '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d$'), '%Y-%m-%d %H:%M:%S')
           AS created
    FROM dwd_payment_info
),
each_order AS (SELECT DISTINCT * FROM order_rows),
each_line AS (SELECT DISTINCT * FROM line_rows),
each_payment AS (SELECT DISTINCT * FROM payment_rows)
