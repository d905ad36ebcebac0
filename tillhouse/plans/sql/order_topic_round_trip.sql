-- uses: timed_facts
SELECT * EXCLUDE (created), strftime(created, '%Y-%m-%d') AS create_date, strftime(created, '%H') AS create_hour,
       epoch_ms(created) - 28800000 AS create_ts
FROM order_rows
