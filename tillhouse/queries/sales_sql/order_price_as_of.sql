-- uses: order_detail_fact, sku_history
SELECT id, l.sku_id, ts_ms, split_original_amount, price AS list_price, valid_from_ms,
    (split_original_amount - sku_num * price::DECIMAL(20, 2))::DECIMAL(38, 4) AS price_gap
FROM order_detail_fact l
LEFT JOIN sku_history h ON h.sku_id = l.sku_id AND valid_from_ms <= ts_ms
    AND ts_ms < coalesce(valid_to_ms, 1e15::BIGINT)
