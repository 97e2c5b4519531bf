-- uses: repaired_records
SELECT w::VARCHAR AS stt, (w + INTERVAL 10 SECOND)::VARCHAR AS edt, cur_date, vc, ch, ar, is_new,
    count(*) FILTER (is_first) AS uv_ct, count(*) FILTER (from_page = '') AS sv_ct, count(*) AS pv_ct,
    coalesce(sum(during_time), 0)::BIGINT AS dur_sum
FROM (
    SELECT *, epoch_ms(ts - ts % 10000) AS w, seq = min(seq) OVER (PARTITION BY mid, cur_date) AS is_first
    FROM repaired_records WHERE NOT is_start
)
GROUP BY ALL
