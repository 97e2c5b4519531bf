-- uses: changes
SELECT * FROM dim_sku_info WHERE id IN (SELECT image['sku_id'] FROM changes WHERE source_table = 'cart_info')
