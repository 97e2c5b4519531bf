-- uses: routed_changes, stored_cells
WITH routed AS (
    SELECT * FROM routed_changes WHERE rule_kind = 'dim' AND sink_key != ''
), writes AS (
    SELECT *, -1 AS ts_ms, -1 AS seq FROM stored_cells
    WHERE sink_table IN (SELECT sink_table FROM current_rules WHERE rule_kind = 'dim')
    UNION ALL
    SELECT sink_table, sink_key, e.key, e.value, ts_ms, seq
    FROM (SELECT *, unnest(kept) AS e FROM routed WHERE op != 'd')
    WHERE e.value != ''
)
SELECT sink_table, row_key, column_name, cell_value
FROM writes w
WHERE NOT EXISTS (
    SELECT 1 FROM routed d
    WHERE d.op = 'd' AND d.sink_table = w.sink_table AND d.sink_key = w.row_key AND [d.ts_ms, d.seq] > [w.ts_ms, w.seq]
)
QUALIFY row_number() OVER (PARTITION BY sink_table, row_key, column_name ORDER BY ts_ms DESC, seq DESC) = 1
