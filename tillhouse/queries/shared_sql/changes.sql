-- uses: envelopes
-- The changes, with the image's fields also read as whole numbers, money and times.
SELECT *, coalesce(image['id'], image['dic_code']) AS row_key,
    map(map_keys(image), [try_cast(regexp_extract(v, '^-?\d+$') AS BIGINT) FOR v IN map_values(image)]) AS whole,
    map(map_keys(image), [try_cast(regexp_extract(v, '^\d{13}$') AS BIGINT) FOR v IN map_values(image)]) AS millis,
    map(map_keys(image),
        [try_cast(regexp_extract(v, '^-?\d+(\.\d+)?$') AS DECIMAL(16, 2)) FOR v IN map_values(image)]) AS money,
    strftime(epoch_ms(ts_ms), '%Y-%m-%d') AS cur_date
FROM envelopes
WHERE topic = 'data' AND verdict = 'ok'
