-- uses: order_detail_fact
SELECT w::VARCHAR AS stt, (w + INTERVAL 10 SECOND)::VARCHAR AS edt, w::DATE::VARCHAR AS cur_date, province_id,
    if(p.id IS NULL, '', p.name) AS province_name, count(DISTINCT order_id) AS order_count,
    coalesce(sum(split_total_amount), 0)::DECIMAL(26, 2) AS order_amount
FROM (SELECT *, epoch_ms(ts_ms - ts_ms % 10000) AS w FROM order_detail_fact)
LEFT JOIN dim_base_province p ON p.id = province_id
GROUP BY w, province_id, province_name
