-- uses: searches, lexicon_load
-- Take what starts each phrase, and go on with the rest.
WITH RECURSIVE rests AS (
    SELECT DISTINCT phrase[unnest(generate_series(1, length(phrase))):] AS rest FROM searches
), heads AS (
    SELECT rest, coalesce(max(word), regexp_extract(rest, '^\p{Han}|^([^\PL\p{Han}]|\p{Nd})+')) AS head
    FROM rests
    LEFT JOIN (SELECT word FROM lexicon_load WHERE list_name = 'search' AND regexp_full_match(word, '\p{Han}+'))
        ON word[1] = rest[1] AND starts_with(rest, word)
    GROUP BY rest
), cut AS (
    SELECT DISTINCT phrase, phrase AS rest, 0 AS pos, '' AS keyword FROM searches
    UNION ALL
    SELECT phrase, rest[greatest(length(head), 1) + 1:], pos + if(head = '', 0, 1), head FROM cut
        JOIN heads USING (rest)
)
SELECT seq, pos, keyword, ts FROM searches JOIN cut USING (phrase) WHERE keyword != ''
