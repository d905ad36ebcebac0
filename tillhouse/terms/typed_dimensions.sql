users AS (
    SELECT id, gender,
           CAST(try_strptime(regexp_extract(birthday, '^\d{4}-\d\d-\d\d$'), '%Y-%m-%d') AS DATE) AS born,
           CAST(trunc((DATE '2024-02-01' - born) / 365) AS INTEGER) AS age
    FROM dim_user_info
),
skus AS (
    SELECT id, sku_name,
           try_cast(regexp_extract(spu_id, '^-?[0-9]+$') AS BIGINT) AS spu_id,
           try_cast(regexp_extract(tm_id, '^-?[0-9]+$') AS BIGINT) AS tm_id,
           try_cast(regexp_extract(category3_id, '^-?[0-9]+$') AS BIGINT) AS category3_id
    FROM dim_sku_info
)
