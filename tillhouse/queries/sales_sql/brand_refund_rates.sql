-- uses: order_detail_fact, order_refund_fact, sku_hierarchy
SELECT trademark_id, trademark_name,
    count(DISTINCT order_id) FILTER (NOT is_refund) AS order_ct,
    coalesce(sum(amount) FILTER (NOT is_refund), 0)::DECIMAL(26, 2) AS order_amount,
    count(DISTINCT order_id) FILTER (is_refund) AS refund_order_ct,
    coalesce(sum(amount) FILTER (is_refund), 0)::DECIMAL(26, 2) AS refund_amount,
    refund_order_ct / nullif(order_ct, 0) AS refund_rate
FROM (
    SELECT false AS is_refund, sku_id, order_id, split_total_amount AS amount FROM order_detail_fact
    UNION ALL
    SELECT true, sku_id, order_id, refund_amount FROM order_refund_fact
)
LEFT JOIN sku_hierarchy USING (sku_id)
GROUP BY trademark_id, trademark_name
