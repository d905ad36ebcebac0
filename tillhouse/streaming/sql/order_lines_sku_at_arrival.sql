-- uses: changes
WITH sku_writes AS (
    SELECT id, CAST(NULL AS BIGINT) AS written_at,
           map {'sku_name': sku_name, 'category3_id': category3_id, 'spu_id': spu_id, 'tm_id': tm_id} AS written
    FROM dim_sku_info
    UNION ALL
    SELECT cells['id'], seq, cells
    FROM changes
    WHERE source_table = 'sku_info' AND operate_type IN ('insert', 'update', 'delete')
),
new_lines AS (
    SELECT seq, row_id AS detail_id, try_cast(regexp_extract(cells['sku_id'], '^-?[0-9]+$') AS BIGINT) AS sku_id,
           cells['sku_name'] AS sold_name
    FROM changes
    WHERE source_table = 'order_detail' AND operate_type = 'insert'
),
seen AS (
    SELECT seq, detail_id, sku_id, sold_name,
           list_reduce(
               list(written ORDER BY written_at NULLS FIRST) FILTER (id IS NOT NULL), lambda a, b: map_concat(a, b)
           ) AS sku
    FROM new_lines
    LEFT JOIN sku_writes ON id = CAST(sku_id AS VARCHAR) AND coalesce(written_at < seq, true)
    GROUP BY seq, detail_id, sku_id, sold_name
)
SELECT seq, detail_id, sku_id, sku IS NOT NULL AS sku_found,
       CASE WHEN sku IS NULL THEN sold_name ELSE sku['sku_name'] END AS sku_name,
       try_cast(regexp_extract(sku['category3_id'], '^-?[0-9]+$') AS BIGINT) AS category3_id,
       try_cast(regexp_extract(sku['spu_id'], '^-?[0-9]+$') AS BIGINT) AS spu_id,
       try_cast(regexp_extract(sku['tm_id'], '^-?[0-9]+$') AS BIGINT) AS tm_id
FROM seen
