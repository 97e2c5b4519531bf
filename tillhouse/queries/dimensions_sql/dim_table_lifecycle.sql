-- uses: envelopes
WITH rule_edits AS (
    SELECT * FROM envelopes WHERE topic = 'rules' AND verdict = 'ok' AND source_table = 'table_process_dim'
), steps AS (
    SELECT DISTINCT sink_table, -1 AS ts_ms, -1 AS seq, true AS present FROM routing_rules WHERE rule_kind = 'dim'
    UNION ALL SELECT before['sink_table'], ts_ms, seq, false FROM rule_edits WHERE op IN ('u', 'd')
    UNION ALL SELECT after['sink_table'], ts_ms, seq, true FROM rule_edits WHERE op != 'd'
)
SELECT sink_table, last(present ORDER BY ts_ms, seq, present) AS is_present,
    count(*) FILTER (present AND NOT was_present AND ts_ms >= 0) AS create_ct,
    count(*) FILTER (was_present AND NOT present) AS drop_ct
FROM (SELECT *, lag(present, 1, false) OVER (PARTITION BY sink_table ORDER BY ts_ms, seq, present) AS was_present
    FROM steps)
WHERE sink_table IS NOT NULL
GROUP BY sink_table
