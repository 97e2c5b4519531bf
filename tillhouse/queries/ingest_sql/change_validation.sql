-- uses: envelopes, changes
SELECT e.seq, e.verdict, c.source_table, c.op, c.ts_ms, c.row_key
FROM envelopes e LEFT JOIN changes c USING (seq)
WHERE e.topic = 'data'
