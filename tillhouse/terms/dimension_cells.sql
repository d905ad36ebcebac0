-- uses: routed
stored_rows AS (
    SELECT 'dim_user_info' AS dim_table, id AS row_key, map {'birthday': birthday, 'gender': gender} AS cells
    FROM dim_user_info
    UNION ALL
    SELECT 'dim_sku_info', id,
           map {'sku_name': sku_name, 'category3_id': category3_id, 'spu_id': spu_id, 'tm_id': tm_id}
    FROM dim_sku_info
    UNION ALL
    SELECT 'dim_base_province', id,
           map {'name': name, 'area_code': area_code, 'iso_code': iso_code, 'iso_3166_2': iso_3166_2}
    FROM dim_base_province
    UNION ALL
    SELECT 'dim_base_category3', id, map {'name': name} FROM dim_base_category3
    UNION ALL
    SELECT 'dim_base_trademark', id, map {'tm_name': tm_name} FROM dim_base_trademark
),
stored_tables (dim_table, key_name, names) AS (
    VALUES ('dim_user_info', 'id', ['birthday', 'gender']),
           ('dim_sku_info', 'id', ['sku_name', 'category3_id', 'spu_id', 'tm_id']),
           ('dim_base_province', 'id', ['name', 'area_code', 'iso_code', 'iso_3166_2']),
           ('dim_base_category3', 'id', ['name']),
           ('dim_base_trademark', 'id', ['tm_name'])
),
dimension_tables AS (
    SELECT * FROM stored_tables
    UNION ALL
    (
        SELECT DISTINCT ON (1) lower(sink_table), coalesce(sink_pk, 'id'), string_split(sink_columns, ',')
        FROM table_process
        WHERE sink_type = 'hbase' AND operate_type = 'insert'
          AND lower(sink_table) NOT IN (SELECT dim_table FROM stored_tables)
        ORDER BY 1, source_table
    )
),
dimension_writes AS (
    SELECT dim_table, row_key, CAST(NULL AS BIGINT) AS seq, cells FROM stored_rows
    UNION ALL
    SELECT dim_table, sent_cells[key_name], seq, cells
    FROM routed JOIN dimension_tables ON lower(sink_table) = dim_table
    WHERE sink_type = 'hbase' AND sent_cells[key_name] IS NOT NULL
),
dimension_cells AS (
    SELECT dim_table, row_key, column_name,
           first(cells[column_name] ORDER BY seq DESC NULLS LAST) FILTER (map_contains(cells, column_name))
               AS column_value
    FROM dimension_writes
    JOIN (SELECT dim_table, key_name, unnest(names) AS column_name FROM dimension_tables) USING (dim_table)
    WHERE column_name NOT IN (key_name, '')
    GROUP BY ALL
)
