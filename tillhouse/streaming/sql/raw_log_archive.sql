SELECT seq, CAST(make_timestamp(epoch_us(received_at)) + INTERVAL 8 HOUR AS DATE) AS dt, payload
FROM ods_base_log
