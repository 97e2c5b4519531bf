-- uses: current_rows
WITH headers AS (
    SELECT image['id'] AS order_id, money['total_amount'] AS header_amount FROM current_rows
        WHERE source_table = 'order_info'
), lines AS (
    SELECT image['order_id'] AS order_id, sum(money['split_total_amount']) AS amount, count(*) AS all_ct,
        count(money['split_total_amount']) AS readable_ct
    FROM current_rows WHERE source_table = 'order_detail' GROUP BY ALL
)
SELECT order_id,
    CASE
        WHEN headers.order_id IS NULL THEN 'no_header'
        WHEN lines.order_id IS NULL THEN 'no_lines'
        WHEN header_amount IS NULL OR readable_ct < all_ct THEN 'unreadable'
        WHEN header_amount != amount THEN 'mismatch'
    END AS problem,
    header_amount, coalesce(amount, 0)::DECIMAL(26, 2) AS line_amount, coalesce(all_ct, 0) AS line_ct
FROM headers FULL JOIN lines USING (order_id)
WHERE order_id IS NOT NULL AND problem IS NOT NULL
