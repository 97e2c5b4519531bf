-- uses: sku_order_window, live_cells
WITH live AS (
    SELECT sink_table, row_key, map(list(column_name), list(cell_value)) AS cells FROM live_cells GROUP BY ALL
), synced_levels AS (
    SELECT row_key AS id, right(sink_table, 1) AS level, cells['name'] AS name,
        cells['category' || try_cast(level AS INTEGER) - 1 || '_id'] AS parent_id
    FROM live
    WHERE sink_table IN ('dim_base_category1', 'dim_base_category2', 'dim_base_category3')
), tree AS (
    SELECT id, level, coalesce(s.name, c.name) AS name, coalesce(s.parent_id, c.parent_id) AS parent_id
    FROM synced_levels s
    FULL JOIN (SELECT *, category_level::VARCHAR AS level FROM dim_base_category) c USING (id, level)
)
SELECT w.* REPLACE (
    s.cells['sku_name'] AS sku_name, s.cells['spu_id'] AS spu_id, p.cells['spu_name'] AS spu_name,
    s.cells['tm_id'] AS trademark_id, t.cells['tm_name'] AS trademark_name,
    s.cells['category3_id'] AS category3_id, c3.name AS category3_name, c3.parent_id AS category2_id,
    c2.name AS category2_name, c2.parent_id AS category1_id, c1.name AS category1_name
)
FROM sku_order_window w
LEFT JOIN live s ON s.sink_table = 'dim_sku_info' AND s.row_key = w.sku_id
LEFT JOIN live p ON p.sink_table = 'dim_spu_info' AND p.row_key = s.cells['spu_id']
LEFT JOIN live t ON t.sink_table = 'dim_base_trademark' AND t.row_key = s.cells['tm_id']
LEFT JOIN tree c3 ON c3.level = '3' AND c3.id = s.cells['category3_id']
LEFT JOIN tree c2 ON c2.level = '2' AND c2.id = c3.parent_id
LEFT JOIN tree c1 ON c1.level = '1' AND c1.id = c2.parent_id
