-- uses: sold_lines
SELECT CAST(opens AS VARCHAR) AS stt, CAST(opens + INTERVAL 10 SECOND AS VARCHAR) AS edt, province_id,
       p.name AS province_name, count(DISTINCT order_id) AS order_ct, count(*) AS line_ct,
       CAST(coalesce(sum(split_total_amount), 0) AS DECIMAL(26, 2)) AS amount
FROM (SELECT *, time_bucket(INTERVAL 10 SECOND, created) AS opens FROM sold_lines)
LEFT JOIN dim_base_province p ON p.id = CAST(province_id AS VARCHAR)
GROUP BY opens, province_id, p.name
