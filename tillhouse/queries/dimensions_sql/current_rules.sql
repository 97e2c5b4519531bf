-- uses: envelopes
SELECT rule_kind, source_table, source_type, sink_table, sink_columns, sink_family, sink_row_key
FROM (
    SELECT rule_kind, source_table, source_type, sink_table, sink_columns, sink_family, sink_row_key,
        'r' AS op, -1 AS ts_ms, -1 AS seq
    FROM routing_rules
    UNION ALL
    SELECT right(source_table, 3), image['source_table'], image['source_type'], image['sink_table'],
        image['sink_columns'], image['sink_family'], image['sink_row_key'], op, ts_ms, seq
    FROM envelopes
    WHERE topic = 'rules' AND verdict = 'ok' AND source_table IN ('table_process_dim', 'table_process_dwd')
)
WHERE source_table IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY rule_kind, source_table, source_type ORDER BY ts_ms DESC, seq DESC) = 1
    AND op != 'd'
