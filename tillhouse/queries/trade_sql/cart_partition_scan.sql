-- uses: cart_daily_snapshot
SELECT * FROM cart_daily_snapshot WHERE ds BETWEEN '20250227' AND '20250302'
