-- uses: order_detail_fact
SELECT id, order_id, user_id, sku_id, sku_name, province_id, activity_id, activity_rule_id, coupon_id, date_id,
    c.millis['operate_time'] AS cancel_time, sku_num, split_original_amount, split_activity_amount,
    split_coupon_amount, split_total_amount, c.ts_ms
FROM order_detail_fact JOIN changes c ON c.image['id'] = order_id
WHERE c.source_table = 'order_info' AND c.op = 'u' AND c.before['order_status'] = '1001'
    AND c.after['order_status'] = '1003'
QUALIFY row_number() OVER (PARTITION BY id ORDER BY c.ts_ms DESC, c.seq DESC) = 1
