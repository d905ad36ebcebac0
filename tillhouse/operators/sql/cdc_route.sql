-- uses: changes
SELECT seq, source_table, operate_type,
       CASE WHEN r.source_table IS NULL THEN 'no_rule' WHEN sink_type = 'kafka' THEN 'fact'
            WHEN sink_type = 'hbase' THEN 'dimension' ELSE 'unsupported' END AS outcome,
       sink_table,
       CAST(len(list_filter(
           map_keys(cells), lambda name: sink_columns <> '' AND NOT list_contains(string_split(sink_columns, ','), name)
       )) AS INTEGER) AS pruned_ct
FROM changes LEFT JOIN table_process r USING (source_table, operate_type)
