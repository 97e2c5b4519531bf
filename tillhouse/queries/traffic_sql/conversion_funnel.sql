-- uses: page_views, cart_add_fact, order_detail_fact, payment_success_fact
SELECT cur_date, count(*) AS view_user_ct, count(c.user_id) AS cart_user_ct, count(o.user_id) AS order_user_ct,
    count(p.user_id) AS pay_user_ct
FROM (SELECT DISTINCT cur_date, uid, ts // 86400000 AS day FROM page_views WHERE page_id = 'good_detail'
    AND uid IS NOT NULL) v
LEFT JOIN (SELECT DISTINCT user_id, ts // 86400000 AS day FROM cart_add_fact) c ON c.user_id = v.uid AND c.day = v.day
LEFT JOIN (SELECT DISTINCT user_id, ts_ms // 86400000 AS day FROM order_detail_fact) o ON o.user_id = c.user_id
    AND o.day = v.day
LEFT JOIN (SELECT DISTINCT user_id, ts_ms // 86400000 AS day FROM payment_success_fact) p ON p.user_id = o.user_id
    AND p.day = v.day
GROUP BY cur_date
