-- uses: comment_fact, sku_hierarchy
SELECT spu_id, spu_name, count(*) AS comment_ct, count(DISTINCT user_id) AS user_ct,
    count(*) FILTER (appraise = '1201') AS good_ct, count(*) FILTER (appraise = '1202') AS neutral_ct,
    count(*) FILTER (appraise = '1203') AS bad_ct, good_ct / comment_ct AS good_rate
FROM comment_fact LEFT JOIN sku_hierarchy USING (sku_id)
GROUP BY spu_id, spu_name
