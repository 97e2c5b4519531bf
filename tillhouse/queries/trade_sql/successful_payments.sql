-- uses: changes
SELECT * FROM changes
WHERE source_table = 'payment_info' AND op = 'u' AND before['payment_status'] IS NOT NULL
    AND after['payment_status'] = '1602'
