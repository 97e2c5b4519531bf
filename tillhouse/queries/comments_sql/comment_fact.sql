-- uses: changes
SELECT image['id'] AS id, image['user_id'] AS user_id, image['sku_id'] AS sku_id, dic_code AS appraise,
    dic_name AS appraise_name, image['comment_txt'] AS comment_txt, ts_ms
FROM changes JOIN dim_base_dic ON dic_code = image['appraise']
WHERE source_table = 'comment_info' AND op != 'd' AND image['id'] IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY image['id'] ORDER BY ts_ms DESC, seq DESC) = 1
