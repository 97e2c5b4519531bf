-- uses: changes
SELECT source_table, field_name, image[field_name] AS missing_value, count(*) AS change_ct,
    min(ts_ms) AS first_ms, max(ts_ms) AS last_ms
FROM changes
JOIN (
    VALUES ('order_info', 'province_id', 'province'), ('order_detail', 'sku_id', 'sku'),
        ('payment_info', 'payment_type', 'code'), ('refund_payment', 'payment_type', 'code'),
        ('order_refund_info', 'refund_type', 'code'), ('order_refund_info', 'refund_reason_type', 'code'),
        ('comment_info', 'appraise', 'code')
) AS checked (source_table, field_name, kind) USING (source_table)
ANTI JOIN (
    SELECT 'province' AS kind, id FROM dim_base_province
    UNION ALL SELECT 'sku', id FROM dim_sku_info
    UNION ALL SELECT 'code', dic_code FROM dim_base_dic
) known ON known.kind = checked.kind AND known.id = image[field_name]
WHERE op != 'd'
GROUP BY ALL
