-- uses: new_visitor_repair
SELECT r.*, is_new FROM log_records r JOIN new_visitor_repair USING (seq)
