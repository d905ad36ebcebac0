feed_messages AS (
    SELECT seq, received_at, payload,
           CAST(make_timestamp(epoch_us(received_at)) + INTERVAL 8 HOUR AS DATE) AS dt,
           json_extract_string(doc, '$.table') AS source_table,
           json_extract_string(doc, '$.type') AS change_type,
           CASE change_type WHEN 'bootstrap-insert' THEN 'insert' ELSE change_type END AS operate_type,
           json_extract(doc, '$.data') AS data,
           source_table IS NOT NULL AND json_type(data) IS NOT DISTINCT FROM 'OBJECT' AS is_change
    FROM (SELECT *, CASE WHEN json_valid(payload) THEN payload END AS doc FROM ods_base_db_m)
)
