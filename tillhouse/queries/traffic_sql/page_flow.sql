-- uses: page_views
SELECT cur_date, from_page, page_id AS to_page, count(*) AS view_ct, count(DISTINCT mid) AS device_ct,
    view_ct / sum(view_ct) OVER (PARTITION BY cur_date, from_page) AS share
FROM page_views
GROUP BY cur_date, from_page, to_page
