-- uses: log_records
SELECT cur_date, vc, count(*) AS record_ct, count(*) FILTER (has_err) AS err_ct,
    count(DISTINCT mid) FILTER (has_err) AS err_device_ct, err_ct / record_ct AS err_rate,
    first(code ORDER BY code_ct DESC, code) AS top_error_code
FROM (SELECT *, j ->> '$.err.error_code' AS code, count(code) OVER (PARTITION BY cur_date, vc, code) AS code_ct
    FROM log_records)
GROUP BY cur_date, vc
