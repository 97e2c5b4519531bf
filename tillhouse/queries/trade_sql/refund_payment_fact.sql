-- uses: changes
WITH updates AS (
    SELECT *, after[status] AS new_status
    FROM (SELECT *, if(source_table = 'order_info', 'order_status', 'refund_status') AS status FROM changes)
    WHERE op = 'u' AND before[status] IS NOT NULL
)
SELECT p.image['id'] AS id, o.image['user_id'] AS user_id, p.image['order_id'] AS order_id, p.image['sku_id'] AS sku_id,
    o.image['province_id'] AS province_id, dic_code AS payment_type_code, dic_name AS payment_type_name,
    strftime(epoch_ms(p.millis['callback_time']), '%Y-%m-%d') AS date_id, p.millis['callback_time'] AS callback_time,
    try_cast(r.whole['refund_num'] AS INTEGER) AS refund_num, p.money['total_amount'] AS refund_amount, p.ts_ms AS ts
FROM updates p
JOIN updates r ON r.image['order_id'] = p.image['order_id'] AND r.image['sku_id'] = p.image['sku_id']
JOIN updates o ON o.image['id'] = p.image['order_id']
JOIN dim_base_dic ON dic_code = p.image['payment_type']
WHERE p.source_table = 'refund_payment' AND p.new_status = '1602' AND p.image['id'] IS NOT NULL
    AND r.source_table = 'order_refund_info' AND r.new_status = '0705'
    AND o.source_table = 'order_info' AND o.new_status = '1006'
QUALIFY row_number() OVER (
    PARTITION BY p.image['id'] ORDER BY p.ts_ms DESC, p.seq DESC, r.ts_ms DESC, r.seq DESC, o.ts_ms DESC, o.seq DESC
) = 1
