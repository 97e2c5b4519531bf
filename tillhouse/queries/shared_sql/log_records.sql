-- uses: log_objects
SELECT *, strftime(epoch_ms(ts), '%Y-%m-%d') AS cur_date
FROM (
    SELECT seq, payload, j,
        try_cast(regexp_extract(j ->> '$.ts', '^\d{13}$') AS BIGINT) AS ts,
        j ->> '$.common.mid' AS mid, nullif(j ->> '$.common.uid', '') AS uid, j ->> '$.common.is_new' AS claimed,
        j ->> '$.common.vc' AS vc, j ->> '$.common.ch' AS ch, j ->> '$.common.ar' AS ar,
        j ->> '$.page.page_id' AS page_id, coalesce(j ->> '$.page.last_page_id', '') AS from_page,
        j ->> '$.page.item' AS item, j ->> '$.page.item_type' AS item_type,
        try_cast(regexp_extract(j ->> '$.page.during_time', '^-?\d+$') AS BIGINT) AS during_time,
        json_type(j, '$.start') IS NOT DISTINCT FROM 'OBJECT' AS is_start,
        json_type(j, '$.err') IS NOT DISTINCT FROM 'OBJECT' AS has_err,
        if(json_type(j, '$.displays') = 'ARRAY', j -> '$.displays[*]', []) AS displays,
        if(json_type(j, '$.actions') = 'ARRAY', j -> '$.actions[*]', []) AS actions
    FROM log_objects
)
WHERE mid != '' AND ts IS NOT NULL
