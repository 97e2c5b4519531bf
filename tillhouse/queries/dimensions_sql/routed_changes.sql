-- uses: changes, current_rules
-- Each change with each rule for its table, and the image's non-null entries that the rule keeps.
SELECT c.seq, c.ts_ms, c.op, c.image, r.rule_kind, r.source_type, r.sink_table, c.image[r.sink_row_key] AS sink_key,
    [e FOR e IN list_sort(map_entries(c.image)) IF e.value IS NOT NULL
        AND (r.wanted IS NULL OR e.key IN r.wanted)] AS kept
FROM changes c
JOIN (SELECT *, [trim(name, ' ') FOR name IN string_split(sink_columns, ',')] AS wanted FROM current_rules) r
    USING (source_table)
WHERE r.sink_table != ''
