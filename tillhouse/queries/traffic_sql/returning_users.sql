-- uses: page_views
SELECT uid, cur_date AS login_date, seq, ts,
    (cur_date::DATE - max(cur_date::DATE) OVER earlier)::INTEGER AS gap_days, if(gap_days >= 8, 1, 0) AS is_return
FROM page_views
WHERE uid IS NOT NULL AND from_page IN ('login', '')
WINDOW earlier AS (PARTITION BY uid ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY seq = min(seq) OVER (PARTITION BY uid, cur_date)
