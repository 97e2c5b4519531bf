-- uses: dim_sync
-- The cells that lookups see: synced ones, and the stored ones of tables without a rule.
SELECT * FROM dim_sync
UNION ALL
SELECT c.* FROM stored_cells c ANTI JOIN current_rules r ON r.rule_kind = 'dim' AND r.sink_table = c.sink_table
