-- uses: order_detail_fact, sku_hierarchy
SELECT w::VARCHAR AS stt, (w + INTERVAL 1 SECOND)::VARCHAR AS edt, w::DATE::VARCHAR AS cur_date, sku_id, h.sku_name,
    spu_id, spu_name, trademark_id, trademark_name, category1_id, category1_name, category2_id, category2_name,
    category3_id, category3_name,
    coalesce(sum(split_original_amount), 0)::DECIMAL(38, 4) AS original_amount,
    coalesce(sum(split_activity_amount), 0)::DECIMAL(26, 2) AS activity_reduce_amount,
    coalesce(sum(split_coupon_amount), 0)::DECIMAL(26, 2) AS coupon_reduce_amount,
    coalesce(sum(split_total_amount), 0)::DECIMAL(26, 2) AS order_amount
FROM (SELECT *, epoch_ms(ts_ms - ts_ms % 1000) AS w FROM order_detail_fact)
LEFT JOIN sku_hierarchy h USING (sku_id)
GROUP BY ALL
