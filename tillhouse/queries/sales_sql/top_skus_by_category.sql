-- uses: order_detail_fact, sku_hierarchy
SELECT date_id, category1_id,
    (row_number() OVER (PARTITION BY date_id, category1_id ORDER BY order_amount DESC, sku_id))::INTEGER AS position,
    sku_id, sku_name, sku_num, order_amount
FROM (
    SELECT date_id, sku_id, coalesce(sum(sku_num), 0)::BIGINT AS sku_num,
        coalesce(sum(split_total_amount), 0)::DECIMAL(26, 2) AS order_amount
    FROM order_detail_fact WHERE sku_id IS NOT NULL GROUP BY ALL
)
LEFT JOIN sku_hierarchy USING (sku_id)
QUALIFY position <= 10
