-- uses: records
record_displays AS (
    SELECT seq, CAST(display_no AS INTEGER) AS display_no, page_id,
           json_extract_string(shown, '$.item') AS item,
           try_cast(regexp_extract(json_extract_string(shown, '$.pos'), '^-?[0-9]+$') AS INTEGER) AS pos
    FROM (
        SELECT seq, page_id, unnest(json_extract(doc, '$.displays[*]')) AS shown,
               unnest(range(1, display_ct + 1)) AS display_no
        FROM records
        WHERE NOT is_start
    )
)
