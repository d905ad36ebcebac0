-- uses: feed_messages
changes AS (
    SELECT *,
           map(json_keys(data), json_extract_string(data, '$.*')) AS cells,
           try_cast(regexp_extract(cells['id'], '^-?[0-9]+$') AS BIGINT) AS row_id
    FROM feed_messages
    WHERE is_change
)
