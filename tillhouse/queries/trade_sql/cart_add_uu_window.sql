-- uses: cart_add_fact
SELECT w::VARCHAR AS stt, (w + INTERVAL 3 SECOND)::VARCHAR AS edt, w::DATE::VARCHAR AS cur_date,
    count(*) AS cart_add_uu_ct
FROM (
    SELECT epoch_ms(ts - ts % 3000) AS w FROM cart_add_fact
    WHERE user_id IS NOT NULL
    QUALIFY seq = min(seq) OVER (PARTITION BY user_id, ts // 86400000)
)
GROUP BY w
