-- uses: log_lines
records AS (
    SELECT * EXCLUDE (reason),
           epoch_ms(ts + 28800000) AS local_time,
           CAST(local_time AS DATE) AS visit_day,
           json_extract_string(doc, '$.common.vc') AS vc,
           json_extract_string(doc, '$.common.ch') AS ch,
           json_extract_string(doc, '$.common.ar') AS ar,
           json_extract_string(doc, '$.common.uid') AS uid,
           json_extract_string(doc, '$.common.is_new') AS is_new,
           json_extract_string(doc, '$.page.page_id') AS page_id,
           json_extract_string(doc, '$.page.last_page_id') AS last_page_id,
           try_cast(regexp_extract(json_extract_string(doc, '$.page.during_time'), '^-?[0-9]+$') AS BIGINT)
               AS during_time,
           json_extract_string(doc, '$.page.item') AS item,
           json_extract_string(doc, '$.start.entry') AS start_entry,
           try_cast(regexp_extract(json_extract_string(doc, '$.start.loading_time'), '^-?[0-9]+$') AS BIGINT)
               AS loading_time,
           json_type(doc, '$.page') IS NOT DISTINCT FROM 'OBJECT' AS has_page,
           coalesce(len(json_keys(doc, '$.start')) > 0, false) AS is_start,
           CAST(coalesce(json_array_length(doc, '$.displays'), 0) AS INTEGER) AS display_ct
    FROM log_lines
    WHERE reason IS NULL
)
