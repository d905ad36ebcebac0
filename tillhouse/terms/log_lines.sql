log_lines AS (
    SELECT *,
           json_extract_string(doc, '$.common.mid') AS mid,
           try_cast(regexp_extract(json_extract_string(doc, '$.ts'), '^-?[0-9]+$') AS BIGINT) AS ts,
           CAST(make_timestamp(epoch_us(received_at)) + INTERVAL 8 HOUR AS DATE) AS dt,
           CASE WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'not_object'
                WHEN mid IS NULL THEN 'no_mid'
                WHEN ts IS NULL THEN 'bad_ts' END AS reason
    FROM (SELECT *, CASE WHEN json_valid(payload) THEN payload END AS doc FROM ods_base_log)
)
