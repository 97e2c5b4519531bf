-- uses: page_views
SELECT * FROM page_views QUALIFY seq = min(seq) OVER (PARTITION BY payload)
