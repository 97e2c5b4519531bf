-- uses: log_objects
SELECT
    CASE
        WHEN ts BETWEEN 0 AND 9999999999 THEN strftime(epoch_ms(ts * 1000), '%Y%m%d')
        WHEN ts BETWEEN 0 AND 9999999999999 THEN strftime(epoch_ms(ts), '%Y%m%d')
        ELSE 'error_bucket'
    END AS day,
    regexp_replace(payload, '[\r\n]', ' ', 'g') AS payload
FROM (SELECT payload, try_cast(regexp_extract(j ->> '$.ts', '^-?\d+$') AS BIGINT) AS ts FROM log_objects)
WHERE payload IS NOT NULL
