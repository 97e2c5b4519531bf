SELECT * FROM (
    UNPIVOT (
        SELECT 'dim_sku_info' AS sink_table, id AS row_key, * FROM dim_sku_info
        UNION ALL BY NAME SELECT 'dim_spu_info' AS sink_table, id AS row_key, * FROM dim_spu_info
        UNION ALL BY NAME SELECT 'dim_base_trademark' AS sink_table, id AS row_key, * FROM dim_base_trademark
        UNION ALL BY NAME SELECT 'dim_base_province' AS sink_table, id AS row_key, * FROM dim_base_province
        UNION ALL BY NAME SELECT 'dim_base_dic' AS sink_table, dic_code AS row_key, * FROM dim_base_dic
    ) ON COLUMNS(* EXCLUDE (sink_table, row_key)) INTO NAME column_name VALUE cell_value
)
WHERE cell_value != ''
