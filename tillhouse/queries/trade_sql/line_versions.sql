-- uses: changes
WITH partners AS (
    SELECT source_table, image, image[if(source_table = 'order_info', 'id', 'order_detail_id')] AS link
    FROM changes
    WHERE op = 'c'
    QUALIFY row_number() OVER (PARTITION BY source_table, link ORDER BY ts_ms DESC, seq DESC) = 1
)
SELECT l.image['id'] AS id, l.image['order_id'] AS order_id, h.image['user_id'] AS user_id,
    l.image['sku_id'] AS sku_id, l.image['sku_name'] AS sku_name, h.image['province_id'] AS province_id,
    a.image['activity_id'] AS activity_id, a.image['activity_rule_id'] AS activity_rule_id,
    c.image['coupon_id'] AS coupon_id,
    strftime(epoch_ms(l.millis['create_time']), '%Y-%m-%d') AS date_id, l.millis['create_time'] AS create_time,
    try_cast(l.whole['sku_num'] AS INTEGER) AS sku_num,
    (sku_num * l.money['order_price']::DECIMAL(20, 2))::DECIMAL(33, 4) AS split_original_amount,
    l.money['split_activity_amount'] AS split_activity_amount, l.money['split_coupon_amount'] AS split_coupon_amount,
    l.money['split_total_amount'] AS split_total_amount, l.ts_ms, l.seq
FROM changes l
JOIN partners h ON h.source_table = 'order_info' AND h.link = l.image['order_id']
LEFT JOIN partners a ON a.source_table = 'order_detail_activity' AND a.link = l.image['id']
LEFT JOIN partners c ON c.source_table = 'order_detail_coupon' AND c.link = l.image['id']
WHERE l.source_table = 'order_detail' AND l.op != 'd' AND l.image['id'] IS NOT NULL
