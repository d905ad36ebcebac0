-- uses: changes
routed AS (
    SELECT * REPLACE (map(kept, list_transform(kept, lambda name: cells[name])) AS cells), cells AS sent_cells
    FROM (
        SELECT *,
               list_sort(list_filter(
                   map_keys(cells),
                   lambda name: coalesce(sink_columns, '') = '' OR list_contains(string_split(sink_columns, ','), name)
               )) AS kept
        FROM changes JOIN table_process USING (source_table, operate_type)
        WHERE sink_type IN ('kafka', 'hbase')
    )
)
