-- uses: changes
WITH names AS (
    SELECT source_table, operate_type, unnest(map_keys(cells)) AS column_name FROM changes
    UNION
    SELECT source_table, operate_type, unnest(regexp_extract_all(sink_columns, '[^,]+')) FROM table_process
),
counted AS (
    SELECT source_table, operate_type, column_name, sink_columns, count(seq) AS change_ct,
           count(*) FILTER (map_contains(cells, column_name)) AS present_ct,
           present_ct - count(cells[column_name]) AS null_ct
    FROM names
    JOIN table_process USING (source_table, operate_type)
    LEFT JOIN changes USING (source_table, operate_type)
    GROUP BY source_table, operate_type, column_name, sink_columns
)
SELECT source_table, operate_type, column_name,
       CASE WHEN present_ct = 0 THEN 'never_sent'
            WHEN coalesce(sink_columns, '') = '' THEN 'kept'
            WHEN list_contains(string_split(sink_columns, ','), column_name) THEN 'kept'
            ELSE 'pruned' END AS status,
       change_ct, present_ct, null_ct
FROM counted
