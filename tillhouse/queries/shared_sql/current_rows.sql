-- uses: change_texts
SELECT * FROM change_texts
WHERE row_key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY source_table, row_key ORDER BY ts_ms DESC, seq DESC) = 1 AND op != 'd'
