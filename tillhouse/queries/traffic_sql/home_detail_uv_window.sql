-- uses: page_views
SELECT w::VARCHAR AS stt, (w + INTERVAL 3 SECOND)::VARCHAR AS edt, cur_date,
    count(*) FILTER (page_id = 'home') AS home_uv_ct, count(*) FILTER (page_id = 'good_detail') AS good_detail_uv_ct
FROM (
    SELECT *, epoch_ms(ts - ts % 3000) AS w FROM page_views
    WHERE page_id IN ('home', 'good_detail')
    QUALIFY seq = min(seq) OVER (PARTITION BY mid, page_id, cur_date)
)
GROUP BY ALL
