-- uses: distinct_views
SELECT first(seq ORDER BY ts, seq) AS first_seq, mid, min(ts) AS start_ms, max(ts) AS end_ms,
    first(page_id ORDER BY ts, seq) AS entry_page, last(page_id ORDER BY ts, seq) AS exit_page,
    count(*) AS pv_ct, coalesce(sum(during_time), 0)::BIGINT AS dur_sum
FROM (SELECT *, count(*) FILTER (from_page = '') OVER (PARTITION BY mid ORDER BY ts, seq) AS session_no
    FROM distinct_views)
GROUP BY mid, session_no
