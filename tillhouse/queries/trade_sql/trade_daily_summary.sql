-- uses: order_detail_fact, order_cancel_fact, payment_success_fact, order_refund_fact, refund_payment_fact
SELECT strftime(epoch_ms(ts_ms), '%Y-%m-%d') AS cur_date,
    count(DISTINCT order_id) FILTER (fact = 'order') AS order_ct,
    count(DISTINCT user_id) FILTER (fact = 'order') AS order_user_ct,
    coalesce(sum(amount) FILTER (fact = 'order'), 0)::DECIMAL(26, 2) AS order_amount,
    count(DISTINCT order_id) FILTER (fact = 'cancel') AS cancel_ct,
    coalesce(sum(amount) FILTER (fact = 'cancel'), 0)::DECIMAL(26, 2) AS cancel_amount,
    count(DISTINCT order_id) FILTER (fact = 'pay') AS pay_ct,
    coalesce(sum(amount) FILTER (fact = 'pay'), 0)::DECIMAL(26, 2) AS pay_amount,
    count(DISTINCT order_id) FILTER (fact = 'refund') AS refund_ct,
    coalesce(sum(amount) FILTER (fact = 'refund'), 0)::DECIMAL(26, 2) AS refund_amount,
    count(DISTINCT order_id) FILTER (fact = 'refund_pay') AS refund_pay_ct,
    coalesce(sum(amount) FILTER (fact = 'refund_pay'), 0)::DECIMAL(26, 2) AS refund_pay_amount
FROM (
    SELECT 'order' AS fact, ts_ms, order_id, user_id, split_total_amount AS amount FROM order_detail_fact
    UNION ALL SELECT 'cancel', ts_ms, order_id, user_id, split_total_amount FROM order_cancel_fact
    UNION ALL SELECT 'pay', ts_ms, order_id, user_id, split_payment_amount FROM payment_success_fact
    UNION ALL SELECT 'refund', ts_ms, order_id, user_id, refund_amount FROM order_refund_fact
    UNION ALL SELECT 'refund_pay', ts, order_id, user_id, refund_amount FROM refund_payment_fact
)
GROUP BY cur_date
