-- uses: returning_users
SELECT w::VARCHAR AS stt, (w + INTERVAL 10 SECOND)::VARCHAR AS edt, login_date AS cur_date,
    sum(is_return)::BIGINT AS back_ct, count(*) AS uu_ct
FROM (SELECT *, epoch_ms(ts - ts % 10000) AS w FROM returning_users)
GROUP BY ALL
