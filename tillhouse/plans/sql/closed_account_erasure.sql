-- uses: changes
WITH closed AS (
    SELECT cells['id'] AS closed_id
    FROM changes
    WHERE source_table = 'user_info' AND operate_type IN ('insert', 'update', 'delete') AND cells['id'] IS NOT NULL
    GROUP BY ALL
    HAVING arg_max(operate_type, seq) = 'delete'
),
stored (table_name, user_id, total_amount) AS (
    SELECT 'dwd_page_log', common.uid, 0 FROM dwd_page_log
    UNION ALL SELECT 'dwd_order_info', CAST(user_id AS VARCHAR), total_amount FROM dwd_order_info
    UNION ALL SELECT 'dwd_payment_info', CAST(user_id AS VARCHAR), total_amount FROM dwd_payment_info
)
SELECT table_name, CASE WHEN closed_id IS NULL THEN user_id END AS user_key,
       count(*) AS row_ct, count(closed_id) AS erased_ct,
       CAST(coalesce(sum(total_amount), 0) AS DECIMAL(26, 2)) AS amount
FROM stored LEFT JOIN closed ON user_id = closed_id
GROUP BY ALL
