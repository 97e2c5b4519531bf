-- uses: changes
SELECT c.seq, o.seq AS info_seq, c.ts_ms, c.db, c.source_table, c.server_id, c.op, c.whole['id'] AS id,
    c.whole['order_id'] AS order_id, c.whole['user_id'] AS user_id, c.whole['sku_id'] AS sku_id,
    c.whole['spu_id'] AS spu_id, c.image['nick_name'] AS nick_name, c.image['appraise'] AS appraise,
    coalesce(d.dic_name, 'N/A') AS dic_name, c.image['comment_txt'] AS comment_txt,
    c.millis['create_time'] AS create_time, o.op AS info_op, o.ts_ms AS info_tm_ms, o.whole['id'] AS info_id,
    o.whole['user_id'] AS info_user_id, o.whole['province_id'] AS info_province_id,
    o.image['consignee'] AS info_consignee, o.money['total_amount'] AS info_total_amount,
    o.image['order_status'] AS info_order_status, o.millis['create_time'] AS info_create_time,
    o.millis['operate_time'] AS info_operate_time, replace(c.cur_date, '-', '') AS ds
FROM changes c
JOIN changes o ON o.image['id'] = c.image['order_id'] AND abs(o.ts_ms - c.ts_ms) <= 60000
LEFT JOIN dim_base_dic d ON d.dic_code = c.image['appraise']
WHERE c.source_table = 'comment_info' AND c.op != 'd' AND o.source_table = 'order_info'
