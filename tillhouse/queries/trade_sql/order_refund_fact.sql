-- uses: changes
SELECT r.image['id'] AS id, r.image['user_id'] AS user_id, r.image['order_id'] AS order_id, r.image['sku_id'] AS sku_id,
    o.image['province_id'] AS province_id, strftime(epoch_ms(r.millis['create_time']), '%Y-%m-%d') AS date_id,
    r.millis['create_time'] AS create_time, kind.dic_code AS refund_type_code, kind.dic_name AS refund_type_name,
    why.dic_code AS refund_reason_type_code, why.dic_name AS refund_reason_type_name,
    r.image['refund_reason_txt'] AS refund_reason_txt, try_cast(r.whole['refund_num'] AS INTEGER) AS refund_num,
    r.money['refund_amount'] AS refund_amount, r.ts_ms
FROM changes r
JOIN changes o ON o.image['id'] = r.image['order_id']
JOIN dim_base_dic kind ON kind.dic_code = r.image['refund_type']
JOIN dim_base_dic why ON why.dic_code = r.image['refund_reason_type']
WHERE r.source_table = 'order_refund_info' AND r.op = 'c' AND r.image['id'] IS NOT NULL
    AND o.source_table = 'order_info' AND o.op = 'u'
    AND o.before['order_status'] IS NOT NULL AND o.after['order_status'] = '1005'
QUALIFY row_number() OVER (PARTITION BY r.image['id'] ORDER BY r.ts_ms DESC, r.seq DESC, o.ts_ms DESC, o.seq DESC) = 1
