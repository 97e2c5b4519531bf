SELECT seq, payload FROM db_changes
WHERE payload IS NOT NULL
    AND seq >= (SELECT min(seq) FROM db_changes WHERE arrived_at >= TIMESTAMPTZ '2025-03-03 00:00:00+00')
