-- uses: repaired_records
SELECT cur_date, ch, is_new,
    count(DISTINCT mid) FILTER (NOT is_start) AS device_ct,
    count(*) FILTER (NOT is_start AND from_page = '') AS sv_ct,
    count(*) FILTER (NOT is_start) AS pv_ct,
    coalesce(sum(during_time) FILTER (NOT is_start), 0)::BIGINT AS dur_sum,
    count(*) FILTER (is_start) AS start_ct,
    count(*) FILTER (has_err) AS err_ct,
    sum(if(is_start, 0, len(displays)))::BIGINT AS display_ct,
    sum(if(is_start, 0, len(actions)))::BIGINT AS action_ct
FROM repaired_records
GROUP BY ALL
