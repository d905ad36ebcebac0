-- uses: changes
WITH cell_values AS (
    SELECT source_table, unnest(map_keys(cells)) AS column_name, unnest(map_values(cells)) AS value FROM changes
),
typed AS (
    SELECT source_table, column_name,
           CASE WHEN count(value) = 0 THEN 'text'
                WHEN count(value) = count_if(CAST(try_cast(value AS BIGINT) AS VARCHAR) = value) THEN 'integer'
                WHEN bool_and(regexp_full_match(value, '-?(0|[1-9][0-9]{0,18})(\.[0-9]{1,6})?')) THEN 'decimal'
                WHEN count(value) = count_if(strftime(try_strptime(value, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S') = value)
                    THEN 'time'
                ELSE 'text' END AS column_type,
           count(value) AS value_ct,
           sum(try_cast(value AS DECIMAL(25, 6))) AS number_sum
    FROM cell_values
    GROUP BY source_table, column_name
)
SELECT source_table, column_name, column_type, row_ct, value_ct,
       CASE WHEN column_type IN ('integer', 'decimal') THEN CAST(number_sum AS DECIMAL(38, 6)) END AS value_sum
FROM typed JOIN (SELECT source_table, count(*) AS row_ct FROM changes GROUP BY ALL) USING (source_table)
