-- uses: changes
WITH steps AS (
    SELECT id, CAST(NULL AS BIGINT) AS seq, CAST(NULL AS TIMESTAMPTZ) AS received_at,
           map {'sku_name': sku_name, 'category3_id': category3_id, 'spu_id': spu_id, 'tm_id': tm_id} AS cells
    FROM dim_sku_info
    UNION ALL
    SELECT cells['id'], seq, received_at, cells
    FROM changes
    WHERE source_table = 'sku_info' AND operate_type IN ('insert', 'update') AND cells['id'] IS NOT NULL
),
-- Values are wrapped in lists so that a null that was written differs from a key that was absent.
states AS (
    SELECT id, seq, received_at,
           [
               (last_value(nullif(map_extract(cells, 'sku_name'), []) IGNORE NULLS) OVER sku)[1],
               (last_value(nullif(map_extract(cells, 'category3_id'), []) IGNORE NULLS) OVER sku)[1],
               (last_value(nullif(map_extract(cells, 'spu_id'), []) IGNORE NULLS) OVER sku)[1],
               (last_value(nullif(map_extract(cells, 'tm_id'), []) IGNORE NULLS) OVER sku)[1]
           ] AS state
    FROM steps
    WINDOW sku AS (PARTITION BY id ORDER BY seq NULLS FIRST)
),
versions AS (
    SELECT * FROM states QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY id ORDER BY seq NULLS FIRST)
)
SELECT id, CAST(row_number() OVER sku AS INTEGER) AS version_no, state[1] AS sku_name, state[2] AS category3_id,
       state[3] AS spu_id, state[4] AS tm_id, seq AS from_seq, received_at AS valid_from,
       lead(received_at) OVER sku AS valid_to
FROM versions
WINDOW sku AS (PARTITION BY id ORDER BY seq NULLS FIRST)
