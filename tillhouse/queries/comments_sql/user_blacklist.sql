-- uses: comment_moderation
SELECT user_id, count(*) AS comment_ct,
    count(*) FILTER (violation_grade = 'P0') AS p0_ct, count(*) FILTER (violation_grade = 'P1') AS p1_ct,
    min(ts_ms) FILTER (violation_grade != '') AS first_flag_ms,
    max(ts_ms) FILTER (violation_grade != '') AS last_flag_ms,
    p0_ct > 0 AS is_blacklisted
FROM comment_moderation
WHERE user_id IS NOT NULL
GROUP BY user_id
HAVING p0_ct + p1_ct > 0
