SELECT
    patient_id,
    device_id,
    heart_rate,
    alert_type,
    landed_at,
    event_time,
    if(event_time > landed_at, 'ahead', 'reset') AS clock_fault,
    make_timestamp(epoch_us(event_time) + min(epoch_us(landed_at) - epoch_us(event_time)) OVER (
        PARTITION BY device_id, CAST(landed_at AS DATE), event_day
    )) AS corrected_time
FROM valid_readings
WHERE event_time > landed_at + INTERVAL 5 MINUTE OR event_time < landed_at - INTERVAL 365 DAY
