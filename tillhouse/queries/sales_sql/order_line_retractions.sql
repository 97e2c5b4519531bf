-- uses: line_versions
SELECT seq, sign, id, order_id, sku_id, province_id, ts_ms,
    (sign * split_original_amount)::DECIMAL(33, 4) AS split_original_amount,
    (sign * split_activity_amount)::DECIMAL(16, 2) AS split_activity_amount,
    (sign * split_coupon_amount)::DECIMAL(16, 2) AS split_coupon_amount,
    (sign * split_total_amount)::DECIMAL(16, 2) AS split_total_amount
FROM (
    SELECT *, 1 AS sign FROM line_versions
    UNION ALL
    SELECT *, -1 FROM line_versions QUALIFY row_number() OVER (PARTITION BY id ORDER BY ts_ms DESC, seq DESC) > 1
)
