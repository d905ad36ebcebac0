-- uses: changes
WITH keyed AS (
    SELECT c.*, cells[coalesce(r.sink_pk, 'id')] AS row_key
    FROM changes c LEFT JOIN table_process r ON r.source_table = c.source_table AND r.operate_type = 'insert'
    WHERE c.operate_type IN ('insert', 'update', 'delete') AND row_key IS NOT NULL
)
SELECT seq, source_table, row_key, change_type, payload
FROM keyed
WHERE seq IN (
    SELECT max(seq) FROM keyed WHERE operate_type = 'delete' GROUP BY source_table, row_key
    UNION
    SELECT max(seq) FROM (SELECT *, unnest(map_keys(cells)) AS name FROM keyed) GROUP BY source_table, row_key, name
)
