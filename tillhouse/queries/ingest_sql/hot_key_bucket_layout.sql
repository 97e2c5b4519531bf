SELECT seq, device_key,
    if(lower(device_key) = 'mid_00000000', '9001',
        lpad((('0x' || right(md5(device_key), 3))::INTEGER % 128)::VARCHAR, 4, '0')) AS bucket
FROM app_log
