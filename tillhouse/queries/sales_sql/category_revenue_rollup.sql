-- uses: order_detail_fact, sku_hierarchy
SELECT date_id, depth, if(depth >= 1, category1_id, NULL) AS category1_id,
    if(depth >= 2, category2_id, NULL) AS category2_id, if(depth >= 3, category3_id, NULL) AS category3_id,
    count(DISTINCT order_id) AS order_ct, count(DISTINCT user_id) AS user_ct,
    coalesce(sum(split_total_amount), 0)::DECIMAL(26, 2) AS order_amount
FROM (SELECT *, unnest([0, 1, 2, 3]) AS depth FROM order_detail_fact)
LEFT JOIN sku_hierarchy USING (sku_id)
GROUP BY ALL
