-- uses: changes
SELECT max(ts_ms) AS ts_ms,
    arg_max(coalesce(try_cast(whole['is_ordered'] AS INTEGER), 0), recency) AS is_ordered,
    arg_max(coalesce(try_cast(whole['sku_num'] AS INTEGER), 0), recency) AS sku_num,
    arg_max(millis['create_time'], recency) AS create_time,
    arg_max(image['user_id'], recency) AS user_id,
    arg_max(coalesce(whole['sku_id'], 0), recency) AS sku_id,
    arg_max(image['sku_name'], recency) AS sku_name,
    coalesce(whole['id'], 0) AS id,
    arg_max(millis['operate_time'], recency) AS operate_time,
    replace(cur_date, '-', '') AS ds
FROM (SELECT *, row_number() OVER (ORDER BY ts_ms, seq) AS recency FROM changes)
WHERE source_table = 'cart_info' AND op IN ('c', 'u')
GROUP BY id, ds
