-- uses: changes
-- The changes, with each side's non-null fields as a=1|b=2.
SELECT *,
    if(before IS NULL, NULL, coalesce(array_to_string(
        [e.key || '=' || e.value FOR e IN list_sort(map_entries(before)) IF e.value IS NOT NULL], '|'),
        '')) AS before_fields,
    if(after IS NULL, NULL, coalesce(array_to_string(
        [e.key || '=' || e.value FOR e IN list_sort(map_entries(after)) IF e.value IS NOT NULL], '|'),
        '')) AS after_fields
FROM changes
