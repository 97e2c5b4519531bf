-- uses: page_views, lexicon_load
SELECT seq, mid, item AS phrase,
    coalesce(item IN (SELECT word FROM lexicon_load WHERE list_name = 'banned'), false) AS is_banned
FROM page_views
WHERE item_type = 'keyword'
