-- uses: order_detail_fact, province_order_window, sku_order_window
WITH summaries AS (
    SELECT 'provinces' AS summary, cur_date, 'order_amount' AS measure, order_amount AS amount
    FROM province_order_window
    UNION ALL
    SELECT 'skus', cur_date, measure, amount
    FROM sku_order_window
    UNPIVOT (amount FOR measure IN (original_amount, activity_reduce_amount, coupon_reduce_amount, order_amount))
), lines AS (
    SELECT strftime(epoch_ms(ts_ms), '%Y-%m-%d') AS cur_date, split_original_amount AS original_amount,
        split_activity_amount AS activity_reduce_amount, split_coupon_amount AS coupon_reduce_amount,
        split_total_amount AS order_amount
    FROM order_detail_fact
), facts AS (
    SELECT cur_date, measure, sum(amount) AS amount
    FROM lines
    UNPIVOT (amount FOR measure IN (original_amount, activity_reduce_amount, coupon_reduce_amount, order_amount))
    GROUP BY ALL
)
SELECT summary, cur_date, measure, sum(s.amount)::DECIMAL(38, 4) AS in_summary,
    coalesce(any_value(f.amount), 0)::DECIMAL(38, 4) AS in_fact, in_summary = in_fact AS agrees
FROM summaries s LEFT JOIN facts f USING (cur_date, measure)
GROUP BY summary, cur_date, measure
