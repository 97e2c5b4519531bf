-- uses: page_views
WITH timely AS (
    SELECT v.* FROM page_views v JOIN app_log USING (seq) WHERE ts <= epoch_ms(arrived_at) + 60000
)
SELECT w::VARCHAR AS stt, (w + INTERVAL 10 SECOND)::VARCHAR AS edt, cur_date, page_id,
    count(*) AS pv_ct, count(DISTINCT mid) AS device_ct
FROM (SELECT *, epoch_ms(ts - ts % 10000) AS w FROM timely)
WHERE epoch_ms(w) + 10000 <= (SELECT max(ts) FROM timely) - 3000
GROUP BY w, cur_date, page_id
