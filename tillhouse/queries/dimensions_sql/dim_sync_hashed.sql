-- uses: routed_changes
SELECT sink_table, md5(sink_key) AS row_key, e.key AS column_name, e.value AS cell_value
FROM (SELECT *, unnest(map_entries(image)) AS e FROM routed_changes)
WHERE rule_kind = 'dim' AND op != 'd' AND sink_key IS NOT NULL AND e.value IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY sink_table, sink_key, e.key ORDER BY ts_ms DESC, seq DESC) = 1
