-- uses: changes
SELECT cur_date, source_table, before[status] AS from_status, after[status] AS to_status,
    count(*) AS update_ct, count(DISTINCT image['id']) AS row_ct
FROM changes
JOIN (
    VALUES ('order_info', 'order_status'), ('payment_info', 'payment_status'),
        ('order_refund_info', 'refund_status'), ('refund_payment', 'refund_status')
) AS watched (source_table, status) USING (source_table)
WHERE op = 'u' AND from_status IS NOT NULL AND to_status IS NOT NULL
GROUP BY ALL
