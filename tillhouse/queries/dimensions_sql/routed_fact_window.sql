-- uses: fact_routing
SELECT w::VARCHAR AS stt, (w + INTERVAL 10 SECOND)::VARCHAR AS edt, w::DATE::VARCHAR AS cur_date, sink_table,
    count(*) AS message_ct, count(DISTINCT (ts_ms, fields)) AS fact_ct
FROM (SELECT *, epoch_ms(ts_ms - ts_ms % 10000) AS w FROM fact_routing)
GROUP BY w, sink_table
