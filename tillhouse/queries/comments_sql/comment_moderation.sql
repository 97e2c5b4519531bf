-- uses: comment_order_wide, lexicon_load
WITH RECURSIVE firsts AS (
    SELECT order_id, ts_ms, user_id, info_consignee AS consignee, ds, comment_txt AS msg
    FROM comment_order_wide
    QUALIFY row_number() OVER (PARTITION BY order_id, ts_ms ORDER BY seq, info_seq) = 1
), longest AS (
    SELECT msg, place, max(term) AS term
    FROM (
        SELECT msg, lower(msg) AS lowered, unnest(string_split(lowered, '')) AS letter,
            generate_subscripts(string_split(lowered, ''), 1) AS place
        FROM (SELECT DISTINCT msg FROM firsts)
    )
    JOIN (SELECT lower(word) AS term FROM lexicon_load WHERE list_name = 'suspect')
        ON term[1] = letter AND starts_with(lowered[place:], term)
    GROUP BY msg, place
), hits AS (
    SELECT DISTINCT msg, 0::BIGINT AS place, '' AS term FROM longest
    UNION ALL
    SELECT msg, min(n.place), arg_min(n.term, n.place)
    FROM hits h JOIN longest n USING (msg)
    WHERE n.place >= h.place + length(h.term)
    GROUP BY msg
), suspect AS (
    SELECT msg, string_agg(term, ', ' ORDER BY place) AS terms
    FROM (SELECT msg, term, min(place) AS place FROM hits WHERE term != '' GROUP BY ALL)
    GROUP BY msg
)
SELECT f.*, if(word IS NULL, 0, 1) AS is_violation,
    CASE WHEN word IS NOT NULL THEN 'P0' WHEN terms IS NOT NULL THEN 'P1' ELSE '' END AS violation_grade,
    coalesce(word, terms, '') AS violation_msg
FROM firsts f
LEFT JOIN lexicon_load ON list_name = 'banned' AND word = string_split(rtrim(f.msg, ','), ',')[-1]
LEFT JOIN suspect USING (msg)
