-- uses: changes
WITH states AS (
    SELECT id AS sku_id, 0::BIGINT AS valid_from_ms, false AS is_deleted, sku_name, tm_id, category3_id,
        try_cast(regexp_extract(price, '^-?\d+(\.\d+)?$') AS DECIMAL(16, 2)) AS price
    FROM dim_sku_info
    UNION ALL
    SELECT image['id'], ts_ms, op = 'd', image['sku_name'], image['tm_id'], image['category3_id'], money['price']
    FROM changes
    WHERE source_table = 'sku_info' AND image['id'] IS NOT NULL
    QUALIFY seq = max(seq) OVER (PARTITION BY image['id'], ts_ms)
), changed AS (
    SELECT *, if(is_deleted, 'deleted', json_array(sku_name, tm_id, category3_id, price::VARCHAR)::VARCHAR) AS state
    FROM states
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY sku_id ORDER BY valid_from_ms)
)
SELECT sku_id, valid_from_ms, lead(valid_from_ms) OVER (PARTITION BY sku_id ORDER BY valid_from_ms) AS valid_to_ms,
    sku_name, tm_id, category3_id, price
FROM changed
QUALIFY NOT is_deleted
