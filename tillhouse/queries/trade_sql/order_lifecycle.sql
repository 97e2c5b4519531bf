-- uses: changes
SELECT image['id'] AS order_id,
    last(image['user_id'] ORDER BY ts_ms, seq) AS user_id,
    last(image['province_id'] ORDER BY ts_ms, seq) AS province_id,
    last(image['order_status'] ORDER BY ts_ms, seq) AS order_status,
    last(op ORDER BY ts_ms, seq) = 'd' AS is_deleted,
    min(ts_ms) FILTER (op = 'c') AS created_ms,
    min(ts_ms) FILTER (op = 'u' AND after['order_status'] = '1002') AS paid_ms,
    min(ts_ms) FILTER (op = 'u' AND after['order_status'] = '1003') AS cancelled_ms,
    min(ts_ms) FILTER (op = 'u' AND after['order_status'] = '1004') AS received_ms,
    min(ts_ms) FILTER (op = 'u' AND after['order_status'] = '1005') AS refund_asked_ms,
    min(ts_ms) FILTER (op = 'u' AND after['order_status'] = '1006') AS refunded_ms
FROM changes
WHERE source_table = 'order_info' AND image['id'] IS NOT NULL
GROUP BY order_id
HAVING created_ms IS NOT NULL
