-- uses: routed
-- data_json has the same values as the query's; key order and number layout may differ.
SELECT seq, sink_type, sink_table, change_type, cells['id'] AS row_id, array_to_string(kept, ',') AS kept_keys,
       CAST(to_json(map(kept, list_transform(kept, lambda name: members[name]))) AS VARCHAR) AS data_json
FROM (SELECT *, map(json_keys(data), json_extract(data, '$.*')) AS members FROM routed)
