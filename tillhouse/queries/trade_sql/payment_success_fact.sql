-- uses: line_versions, successful_payments
SELECT id AS order_detail_id, order_id, user_id, sku_id, sku_name, province_id, activity_id, activity_rule_id,
    coupon_id,
    dic_code AS payment_type_code, dic_name AS payment_type_name, p.millis['callback_time'] AS callback_time, sku_num,
    split_original_amount, split_activity_amount, split_coupon_amount, split_total_amount AS split_payment_amount,
    p.ts_ms
FROM line_versions v
JOIN successful_payments p ON p.image['order_id'] = order_id AND v.ts_ms BETWEEN p.ts_ms - 1800000 AND p.ts_ms + 5000
JOIN dim_base_dic ON dic_code = p.image['payment_type']
QUALIFY row_number() OVER (PARTITION BY id ORDER BY p.ts_ms DESC, p.seq DESC, v.ts_ms DESC, v.seq DESC) = 1
