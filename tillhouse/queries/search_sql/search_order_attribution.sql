-- uses: searches, order_detail_fact
WITH credited AS (
    SELECT phrase, order_id, split_total_amount
    FROM order_detail_fact JOIN searches ON uid = user_id AND ts BETWEEN ts_ms - 1800000 AND ts_ms
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY ts DESC, seq DESC) = 1
)
SELECT phrase, search_ct, count(DISTINCT order_id) AS order_ct,
    coalesce(sum(split_total_amount), 0)::DECIMAL(26, 2) AS order_amount
FROM (SELECT phrase, count(*) AS search_ct FROM searches GROUP BY phrase)
LEFT JOIN credited USING (phrase)
GROUP BY phrase, search_ct
