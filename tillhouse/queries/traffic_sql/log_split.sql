-- uses: repaired_records
SELECT seq, 'err' AS stream, 0 AS pos, mid, is_new, page_id, ts, j ->> '$.err.error_code' AS detail
FROM repaired_records WHERE has_err
UNION ALL
SELECT seq, 'start', 0, mid, is_new, page_id, ts, j ->> '$.start.entry' FROM repaired_records WHERE is_start
UNION ALL
SELECT seq, 'page', 0, mid, is_new, page_id, ts, item FROM repaired_records WHERE NOT is_start
UNION ALL
SELECT seq, 'display', generate_subscripts(displays, 1)::INTEGER, mid, is_new, page_id, ts,
    unnest(displays) ->> '$.item'
FROM repaired_records WHERE NOT is_start
UNION ALL
SELECT seq, 'action', generate_subscripts(actions, 1)::INTEGER, mid, is_new, page_id, NULL,
    unnest(actions) ->> '$.action_id'
FROM repaired_records WHERE NOT is_start
UNION ALL
SELECT seq, 'dirty', 0, NULL, NULL, NULL, NULL, NULL FROM app_log ANTI JOIN log_records USING (seq)
