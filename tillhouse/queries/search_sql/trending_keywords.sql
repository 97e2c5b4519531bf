-- uses: search_tokens
SELECT w::VARCHAR AS stt, (w + INTERVAL 1 HOUR)::VARCHAR AS edt,
    (row_number() OVER (PARTITION BY w ORDER BY count(*) DESC, keyword))::INTEGER AS position,
    keyword, count(*) AS keyword_count
FROM (SELECT *, epoch_ms((ts // 900000 - unnest([0, 1, 2, 3])) * 900000) AS w FROM search_tokens)
GROUP BY w, keyword
QUALIFY position <= 10
