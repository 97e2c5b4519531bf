-- uses: changes
WITH placed AS (
    SELECT image['id'] AS order_id, image['user_id'] AS user_id, ts_ms AS created_ms, ts_ms + 1800000 AS deadline_ms
    FROM changes
    WHERE source_table = 'order_info' AND op = 'c' AND image['id'] IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY image['id'] ORDER BY ts_ms, seq) = 1
), settled AS (
    SELECT image['order_id'] AS order_id, ts_ms FROM changes
    WHERE source_table = 'payment_info' AND op = 'u' AND after['payment_status'] = '1602'
    UNION ALL
    SELECT image['id'], ts_ms FROM changes WHERE source_table = 'order_info' AND op = 'u'
        AND after['order_status'] = '1003'
)
SELECT p.* FROM placed p ANTI JOIN settled s ON s.order_id = p.order_id AND s.ts_ms <= p.deadline_ms
WHERE deadline_ms < (SELECT max(ts_ms) FROM changes)
