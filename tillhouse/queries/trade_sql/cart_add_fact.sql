-- uses: changes
SELECT seq, image['id'] AS id, image['user_id'] AS user_id, image['sku_id'] AS sku_id,
    whole['sku_num'] - if(op = 'c', 0, try_cast(regexp_extract(before['sku_num'], '^-?\d+$') AS BIGINT)) AS sku_num,
    ts_ms AS ts
FROM changes
WHERE source_table = 'cart_info' AND (op = 'c' OR op = 'u' AND sku_num > 0)
