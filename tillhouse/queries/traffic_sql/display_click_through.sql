-- uses: distinct_views
WITH followed AS (
    SELECT seq, displays,
        lead(if(page_id = 'good_detail' AND from_page != '', item, NULL))
            OVER (PARTITION BY mid ORDER BY ts, seq) AS opened
    FROM distinct_views
), impressions AS (
    SELECT DISTINCT seq, opened, display ->> '$.item' AS sku_id
    FROM (SELECT *, unnest(displays) AS display FROM followed)
    WHERE (display ->> '$.item_type') = 'sku_id'
)
SELECT sku_id, count(*) AS impression_ct, count(*) FILTER (opened = sku_id) AS click_ct,
    click_ct / impression_ct AS click_rate
FROM impressions
WHERE sku_id IS NOT NULL
GROUP BY sku_id
