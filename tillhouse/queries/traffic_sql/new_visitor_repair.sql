-- uses: log_records
SELECT seq, mid, ts, claimed,
    (first(cur_date::DATE - if(claimed = '1', 0, 1)) OVER (PARTITION BY mid ORDER BY seq))::VARCHAR AS first_day,
    if(claimed = '1' AND cur_date != first_day, '0', claimed) AS is_new
FROM log_records
