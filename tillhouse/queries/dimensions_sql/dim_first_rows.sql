SELECT (row_number() OVER (ORDER BY id))::INTEGER AS position, * FROM dim_sku_info QUALIFY position <= 100
