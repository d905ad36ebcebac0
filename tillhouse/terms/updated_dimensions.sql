-- uses: dimension_cells
-- From here on, the dimensions' names mean their state after the change feed.
updated_rows AS (
    SELECT dim_table, row_key AS id, map_from_entries(list((column_name, column_value))) AS cell
    FROM dimension_cells
    GROUP BY ALL
),
dim_user_info AS (
    SELECT id, cell['birthday'] AS birthday, cell['gender'] AS gender
    FROM updated_rows WHERE dim_table = 'dim_user_info'
),
dim_sku_info AS (
    SELECT id, cell['sku_name'] AS sku_name, cell['category3_id'] AS category3_id, cell['spu_id'] AS spu_id,
           cell['tm_id'] AS tm_id
    FROM updated_rows WHERE dim_table = 'dim_sku_info'
),
dim_base_province AS (
    SELECT id, cell['name'] AS name, cell['area_code'] AS area_code, cell['iso_code'] AS iso_code,
           cell['iso_3166_2'] AS iso_3166_2
    FROM updated_rows WHERE dim_table = 'dim_base_province'
),
dim_base_category3 AS (SELECT id, cell['name'] AS name FROM updated_rows WHERE dim_table = 'dim_base_category3'),
dim_base_trademark AS (SELECT id, cell['tm_name'] AS tm_name FROM updated_rows WHERE dim_table = 'dim_base_trademark')
