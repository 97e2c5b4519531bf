-- uses: changes
SELECT source_table, e.key AS field_name, change_ct, count(*) AS filled_ct, count(*) FILTER (e.value = '') AS empty_ct,
    min(ts_ms) AS first_ms, max(ts_ms) AS last_ms, max(length(e.value))::INTEGER AS max_length
FROM (
    SELECT *, unnest(map_entries(after)) AS e
    FROM (SELECT source_table, ts_ms, after, count(*) OVER (PARTITION BY source_table) AS change_ct FROM changes
        WHERE op != 'd')
)
WHERE e.value IS NOT NULL
GROUP BY ALL
