-- uses: page_views
SELECT seq, ts, uid, lower(item) AS phrase FROM page_views
WHERE from_page = 'search' AND item_type = 'keyword' AND item IS NOT NULL
