SELECT l.id AS detail_id, l.sku_id, own.tm_id, own.category3_id,
       last(other.id ORDER BY length(other.id), other.id) AS match_id,
       last(other.sku_name ORDER BY length(other.id), other.id) AS match_name, count(other.id) AS match_ct
FROM (SELECT DISTINCT id, sku_id FROM dwd_order_detail) l
LEFT JOIN dim_sku_info own ON own.id = CAST(l.sku_id AS VARCHAR)
LEFT JOIN dim_sku_info other ON other.tm_id = own.tm_id AND other.category3_id = own.category3_id
GROUP BY l.id, l.sku_id, own.tm_id, own.category3_id
