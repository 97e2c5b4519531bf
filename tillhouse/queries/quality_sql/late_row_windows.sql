-- uses: page_views
WITH arrivals AS (
    SELECT ts - ts % 10000 AS start_ms,
        max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest
    FROM page_views
)
SELECT delay_ms, epoch_ms(start_ms)::VARCHAR AS stt, epoch_ms(start_ms + 10000)::VARCHAR AS edt,
    epoch_ms(start_ms)::DATE::VARCHAR AS cur_date,
    count(*) FILTER (newest IS NULL OR start_ms + 10000 > newest - delay_ms) AS pv_ct,
    count(*) FILTER (start_ms + 10000 <= newest - delay_ms) AS late_ct
FROM (SELECT *, unnest([0, 3000])::BIGINT AS delay_ms FROM arrivals)
GROUP BY delay_ms, start_ms
