-- uses: search_tokens
SELECT w::VARCHAR AS stt, w::DATE::VARCHAR AS cur_date, keyword, count(*) AS keyword_count
FROM (SELECT *, epoch_ms(ts - ts % 2000) AS w FROM search_tokens)
GROUP BY w, keyword
