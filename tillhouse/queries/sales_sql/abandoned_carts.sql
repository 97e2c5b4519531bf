-- uses: current_rows
SELECT c.*,
    (sku_num::DECIMAL(20, 0) * try_cast(regexp_extract(price, '^-?\d+(\.\d+)?$') AS DECIMAL(16, 2)))::DECIMAL(26, 2)
        AS cart_value
FROM (
    SELECT image['sku_id'] AS sku_id, count(*) AS line_ct, count(DISTINCT image['user_id']) AS user_ct,
        coalesce(sum(whole['sku_num']), 0)::BIGINT AS sku_num
    FROM current_rows
    WHERE source_table = 'cart_info' AND image['is_ordered'] = '0'
        AND ts_ms <= (SELECT max(ts_ms) FROM changes) - 86400000
    GROUP BY ALL
) c
LEFT JOIN dim_sku_info ON id = sku_id
