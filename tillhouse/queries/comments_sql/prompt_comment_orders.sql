-- uses: comment_order_wide
-- Stored tables are taken in one micro-batch, within which nothing is late. Times from the future are set aside.
SELECT w.* FROM comment_order_wide w JOIN db_changes c ON c.seq = w.seq JOIN db_changes o ON o.seq = w.info_seq
WHERE w.ts_ms <= epoch_ms(c.arrived_at) + 60000 AND w.info_tm_ms <= epoch_ms(o.arrived_at) + 60000
