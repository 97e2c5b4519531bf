-- uses: change_texts
SELECT source_table, row_key, seq, op, ts_ms, before_fields, after_fields FROM change_texts
UNION ALL
SELECT 'sku_info', id, NULL, 'r', 1740009600000, NULL,
    concat_ws('|', 'category3_id=' || category3_id, 'id=' || id, 'price=' || price, 'sku_name=' || sku_name,
        'spu_id=' || spu_id, 'tm_id=' || tm_id)
FROM dim_sku_info
UNION ALL
SELECT 'spu_info', id, NULL, 'r', 1740009600000, NULL,
    concat_ws('|', 'category3_id=' || category3_id, 'description=' || description, 'id=' || id,
        'spu_name=' || spu_name, 'tm_id=' || tm_id)
FROM dim_spu_info
