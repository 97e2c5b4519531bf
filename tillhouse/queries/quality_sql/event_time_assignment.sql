-- uses: log_objects
SELECT seq,
    CASE
        WHEN millis IS NOT NULL THEN 'millis'
        WHEN seconds IS NOT NULL THEN 'seconds'
        WHEN first_action IS NOT NULL THEN 'first_action'
        ELSE 'none'
    END AS time_source,
    coalesce(millis, seconds * 1000, first_action) AS event_ms, epoch_us(arrived_at) // 1000 - event_ms AS lag_ms
FROM (
    SELECT *, try_cast(regexp_extract(j ->> '$.ts', '^\d{13}$') AS BIGINT) AS millis,
        try_cast(regexp_extract(j ->> '$.ts', '^\d{10}$') AS BIGINT) AS seconds,
        try_cast(regexp_extract(j ->> '$.actions[0].ts', '^\d{13}$') AS BIGINT) AS first_action
    FROM log_objects
)
WHERE j IS NOT NULL
