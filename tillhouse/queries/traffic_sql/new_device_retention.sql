-- uses: log_records
WITH new_devices AS (
    SELECT mid, cur_date AS cohort_date FROM log_records QUALIFY seq = min(seq) OVER (PARTITION BY mid)
        AND claimed = '1'
)
SELECT cohort_date, (cur_date::DATE - cohort_date::DATE)::INTEGER AS day_offset, cohort_ct,
    count(DISTINCT mid) AS retained_ct, retained_ct / cohort_ct AS retention
FROM (SELECT *, count(*) OVER (PARTITION BY cohort_date) AS cohort_ct FROM new_devices)
JOIN log_records USING (mid)
WHERE cur_date >= cohort_date
GROUP BY cohort_date, day_offset, cohort_ct
