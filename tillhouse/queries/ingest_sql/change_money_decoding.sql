-- uses: changes
WITH images AS (
    SELECT seq, source_table, 'before' AS side, before AS fields FROM changes
    UNION ALL
    SELECT seq, source_table, 'after', after FROM changes
), formed AS (
    SELECT *,
        CASE
            WHEN regexp_full_match(text, '-?\d+(\.\d+)?') THEN 'plain'
            WHEN regexp_full_match(text, '-?\d+(\.\d+)?[eE][-+]?\d+') THEN 'exponent'
            WHEN regexp_full_match(text, '[A-Za-z0-9+/]+={0,2}') AND length(text) % 4 = 0 THEN 'bytes'
            ELSE 'unreadable'
        END AS wire_form,
        CASE WHEN wire_form = 'bytes' THEN hex(from_base64(text)) END AS digits
    FROM (SELECT *, unnest(map_keys(fields)) AS field_name, unnest(map_values(fields)) AS text FROM images)
    WHERE regexp_matches(field_name, '(^price|_price|_amount)$') AND text IS NOT NULL
)
SELECT seq, side, field_name, source_table, wire_form,
    CASE
        WHEN wire_form IN ('plain', 'exponent') THEN try_cast(text AS DECIMAL(16, 2))
        WHEN length(digits) <= 16 THEN try_cast(
            (('0x' || digits)::UBIGINT - if(digits >= '8', 1::HUGEINT << (4 * length(digits)), 0))::DECIMAL(20, 0) * 0.01
            AS DECIMAL(16, 2))
    END AS amount
FROM formed
