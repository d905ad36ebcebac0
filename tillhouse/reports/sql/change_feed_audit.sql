-- uses: feed_messages
SELECT dt, CASE WHEN is_change THEN m.source_table END AS source_table,
       CASE WHEN is_change THEN m.change_type END AS change_type,
       CASE WHEN NOT is_change THEN 'unusable' WHEN r.source_table IS NULL THEN 'no_rule'
            WHEN sink_type = 'kafka' THEN 'fact' WHEN sink_type = 'hbase' THEN 'dimension'
            ELSE 'unsupported' END AS outcome,
       count(*) AS message_ct, min(seq) AS first_seq, max(seq) AS last_seq
FROM feed_messages m LEFT JOIN table_process r ON r.source_table = m.source_table AND r.operate_type = m.operate_type
GROUP BY 1, 2, 3, 4
