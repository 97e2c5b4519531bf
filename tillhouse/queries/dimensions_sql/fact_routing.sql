-- uses: routed_changes
SELECT seq, source_type, sink_table, ts_ms,
    coalesce(array_to_string([e.key || '=' || e.value FOR e IN kept], '|'), '') AS fields
FROM routed_changes
WHERE rule_kind = 'dwd' AND op != 'd' AND coalesce(source_type, op) = op
