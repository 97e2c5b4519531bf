-- uses: order_detail_fact
SELECT * FROM order_detail_fact
