-- uses: order_detail_fact, payment_success_fact
SELECT image['order_id'] AS order_id, image['id'] AS payment_id, image['payment_type'] AS payment_type,
    money['total_amount'] AS total_amount, ts_ms,
    CASE
        WHEN image['order_id'] NOT IN (SELECT l.order_id FROM order_detail_fact l) THEN 'no_lines'
        WHEN image['payment_type'] IN (SELECT dic_code FROM dim_base_dic) THEN 'out_of_range'
        ELSE 'unknown_type'
    END AS reason
FROM successful_payments
WHERE image['order_id'] IS NOT NULL AND image['order_id'] NOT IN (SELECT p.order_id FROM payment_success_fact p)
QUALIFY row_number() OVER (PARTITION BY image['order_id'] ORDER BY ts_ms DESC, seq DESC) = 1
