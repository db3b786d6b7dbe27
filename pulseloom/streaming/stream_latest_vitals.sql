SELECT
    patient_id,
    event_time,
    device_id,
    heart_rate,
    activity,
    alert_type,
    max(event_time) FILTER (alert_type = 'critical_alert') OVER (PARTITION BY patient_id)
        AS last_critical_time
FROM valid_readings
QUALIFY 1 = row_number() OVER (
    PARTITION BY patient_id
    ORDER BY event_time DESC, heart_rate DESC, device_id, activity, alert_type
)
