-- uses: line_versions
SELECT * EXCLUDE (seq) FROM line_versions QUALIFY row_number() OVER (PARTITION BY id ORDER BY ts_ms DESC, seq DESC) = 1
