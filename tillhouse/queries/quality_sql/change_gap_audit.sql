-- uses: changes
WITH once AS (
    SELECT *, list_sort([e FOR e IN map_entries(before) IF e.value IS NOT NULL]) AS was,
        list_sort([e FOR e IN map_entries(after) IF e.value IS NOT NULL]) AS became
    FROM changes
    WHERE row_key IS NOT NULL
    QUALIFY seq = min(seq) OVER (PARTITION BY payload)
)
SELECT seq, lag(seq) OVER history AS previous_seq, source_table, row_key,
    CASE
        WHEN op = 'c' AND lag(op) OVER history != 'd' THEN 'insert_on_live'
        WHEN op IN ('u', 'd') AND lag(op) OVER history = 'd' THEN 'after_delete'
        WHEN op IN ('u', 'd') AND was != lag(became) OVER history THEN 'stale_before'
    END AS problem
FROM once
WINDOW history AS (PARTITION BY source_table, row_key ORDER BY ts_ms, seq)
QUALIFY problem IS NOT NULL
