SELECT
    file_name,
    patient_id,
    device_id,
    timestamp_text,
    heart_rate,
    activity,
    alert_type AS old_alert_type,
    CASE
        WHEN heart_rate < 50 THEN 'low_alert'
        WHEN heart_rate < 110 THEN 'normal'
        WHEN activity = 'rest' THEN 'critical_alert'
        ELSE 'high_alert'
    END AS new_alert_type
FROM readings
WHERE heart_rate IS NOT NULL AND alert_type IS DISTINCT FROM new_alert_type
