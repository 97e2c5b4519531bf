SELECT 'dim_base_dic' AS table_name, count(*) AS row_ct FROM dim_base_dic
UNION ALL SELECT 'dim_base_province', count(*) FROM dim_base_province
UNION ALL SELECT 'dim_base_trademark', count(*) FROM dim_base_trademark
UNION ALL SELECT 'dim_base_category', count(*) FROM dim_base_category
UNION ALL SELECT 'dim_spu_info', count(*) FROM dim_spu_info
UNION ALL SELECT 'dim_sku_info', count(*) FROM dim_sku_info
