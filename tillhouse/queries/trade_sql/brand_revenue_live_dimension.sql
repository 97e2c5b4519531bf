-- uses: order_detail_fact, live_cells
SELECT date_id, sku.cell_value AS trademark_id, brand.cell_value AS trademark_name,
    count(DISTINCT order_id) AS order_ct,
    coalesce(sum(split_total_amount), 0)::DECIMAL(26, 2) AS order_amount
FROM order_detail_fact
LEFT JOIN live_cells sku ON sku.sink_table = 'dim_sku_info' AND sku.column_name = 'tm_id' AND sku.row_key = sku_id
LEFT JOIN live_cells brand
    ON brand.sink_table = 'dim_base_trademark' AND brand.column_name = 'tm_name' AND brand.row_key = sku.cell_value
GROUP BY ALL
