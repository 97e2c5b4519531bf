-- uses: changes
SELECT row_key || '_' || ts_ms AS id,
    CASE op WHEN 'r' THEN 'READ' WHEN 'c' THEN 'CREATE' WHEN 'u' THEN 'UPDATE' ELSE 'DELETE' END AS op,
    db AS db_name, to_json(before)::VARCHAR AS log_before, to_json(after)::VARCHAR AS log_after,
    source_table AS t_name, ts_ms::VARCHAR AS ts
FROM changes
WHERE row_key IS NOT NULL
QUALIFY seq = max(seq) OVER (PARTITION BY source_table, row_key, ts_ms)
