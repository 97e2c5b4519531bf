-- uses: current_rows
SELECT source_table, row_key, op, ts_ms, after_fields AS fields FROM current_rows
