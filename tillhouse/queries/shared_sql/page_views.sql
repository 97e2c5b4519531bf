-- uses: log_records
SELECT * FROM log_records WHERE NOT is_start
