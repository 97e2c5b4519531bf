WITH filled AS (
    SELECT 'dim_base_dic' AS table_name, ['dic_code', 'dic_name', 'parent_code'] AS names,
        [count(dic_code), count(dic_name), count(parent_code)] AS counts FROM dim_base_dic
    UNION ALL SELECT 'dim_base_province', ['id', 'name'], [count(id), count(name)] FROM dim_base_province
    UNION ALL SELECT 'dim_base_trademark', ['id', 'tm_name'], [count(id), count(tm_name)] FROM dim_base_trademark
    UNION ALL SELECT 'dim_base_category', ['id', 'category_level', 'name', 'parent_id'],
        [count(id), count(category_level), count(name), count(parent_id)] FROM dim_base_category
    UNION ALL SELECT 'dim_spu_info', ['id', 'spu_name', 'description', 'category3_id', 'tm_id'],
        [count(id), count(spu_name), count(description), count(category3_id), count(tm_id)] FROM dim_spu_info
    UNION ALL SELECT 'dim_sku_info', ['id', 'sku_name', 'spu_id', 'category3_id', 'tm_id', 'price'],
        [count(id), count(sku_name), count(spu_id), count(category3_id), count(tm_id), count(price)] FROM dim_sku_info
)
SELECT table_name, column_name, position::INTEGER AS position,
    if(column_name = 'category_level', 'int', 'string') AS data_type, filled_ct
FROM (
    SELECT table_name, unnest(names) AS column_name, generate_subscripts(names, 1) AS position,
        unnest(counts) AS filled_ct
    FROM filled
)
