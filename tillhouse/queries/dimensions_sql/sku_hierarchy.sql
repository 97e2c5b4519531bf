SELECT s.id AS sku_id, s.sku_name, s.spu_id, p.spu_name, s.tm_id AS trademark_id, t.tm_name AS trademark_name,
    s.category3_id, c3.name AS category3_name, c3.parent_id AS category2_id, c2.name AS category2_name,
    c2.parent_id AS category1_id, c1.name AS category1_name
FROM dim_sku_info s
LEFT JOIN dim_spu_info p ON p.id = s.spu_id
LEFT JOIN dim_base_trademark t ON t.id = s.tm_id
LEFT JOIN dim_base_category c3 ON c3.category_level = 3 AND c3.id = s.category3_id
LEFT JOIN dim_base_category c2 ON c2.category_level = 2 AND c2.id = c3.parent_id
LEFT JOIN dim_base_category c1 ON c1.category_level = 1 AND c1.id = c2.parent_id
