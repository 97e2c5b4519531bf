-- uses: successful_payments
SELECT w::VARCHAR AS stt, (w + INTERVAL 10 SECOND)::VARCHAR AS edt, w::DATE::VARCHAR AS cur_date,
    count(*) AS payment_suc_unique_user_count, count(*) FILTER (is_first_ever) AS payment_suc_new_user_count
FROM (
    SELECT epoch_ms(ts_ms - ts_ms % 10000) AS w, seq = min(seq) OVER (PARTITION BY image['user_id']) AS is_first_ever
    FROM successful_payments
    WHERE image['user_id'] IS NOT NULL
    QUALIFY seq = min(seq) OVER (PARTITION BY image['user_id'], cur_date)
)
GROUP BY w
