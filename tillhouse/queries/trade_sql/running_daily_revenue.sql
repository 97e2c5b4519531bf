-- uses: order_detail_fact
WITH lines AS (SELECT *, epoch_ms(ts_ms - ts_ms % 10000) AS w FROM order_detail_fact)
SELECT now.w::VARCHAR AS stt, (now.w + INTERVAL 10 SECOND)::VARCHAR AS edt, now.w::DATE::VARCHAR AS cur_date,
    now.province_id, count(DISTINCT order_id) AS day_order_ct,
    coalesce(sum(split_total_amount), 0)::DECIMAL(26, 2) AS day_amount
FROM (SELECT DISTINCT w, province_id FROM lines) now
JOIN lines l ON l.province_id IS NOT DISTINCT FROM now.province_id AND l.w::DATE = now.w::DATE AND l.w <= now.w
GROUP BY now.w, now.province_id
