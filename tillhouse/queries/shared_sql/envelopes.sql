-- Both change topics with a verdict on each message. Fractions are quoted first, to stay as written.
WITH messages AS (
    SELECT 'data' AS topic, seq, payload FROM db_changes
    UNION ALL
    SELECT 'rules', seq, payload FROM rule_changes
), objects AS (
    SELECT *, CASE WHEN json_valid(payload) THEN CASE WHEN json_type(payload) = 'OBJECT' THEN
        regexp_replace(payload, '([{,]\s*"\w+"\s*:\s*)(-?\d+[.eE][-+.\deE]*)', '\1"\2"', 'g')::JSON END END AS j
    FROM messages
), typed AS (
    SELECT topic, seq, payload, j IS NOT NULL AS is_object,
        j ->> '$.op' AS op, j ->> '$.source.table' AS source_table,
        j ->> '$.source.db' AS db, j ->> '$.source.server_id' AS server_id,
        try_cast(regexp_extract(j ->> '$.ts_ms', '^\d{13}$') AS BIGINT) AS ts_ms,
        CASE WHEN json_type(j, '$.before') = 'OBJECT' THEN (j -> '$.before')::MAP(VARCHAR, VARCHAR) END AS before,
        CASE WHEN json_type(j, '$.after') = 'OBJECT' THEN (j -> '$.after')::MAP(VARCHAR, VARCHAR) END AS after
    FROM objects
)
SELECT *, if(op = 'd', before, after) AS image,
    CASE
        WHEN payload IS NULL THEN 'tombstone'
        WHEN NOT is_object THEN 'not_object'
        WHEN op IS NULL OR op NOT IN ('r', 'c', 'u', 'd') THEN 'bad_op'
        WHEN source_table IS NULL THEN 'no_table'
        WHEN ts_ms IS NULL THEN 'bad_time'
        WHEN image IS NULL THEN 'no_image'
        ELSE 'ok'
    END AS verdict
FROM typed
