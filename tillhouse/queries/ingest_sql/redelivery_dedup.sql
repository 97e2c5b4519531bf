-- uses: changes
SELECT seq, source_table, op, row_key, ts_ms FROM changes QUALIFY seq = min(seq) OVER (PARTITION BY payload)
