SELECT
    patient_id,
    count(*) FILTER (NOT is_live) AS archive_records,
    count(*) FILTER (is_live) AS live_records,
    avg(heart_rate) AS average_heart_rate,
    min(heart_rate) AS min_heart_rate,
    max(heart_rate) AS max_heart_rate,
    count(patient_id) AS total_readings,
    count(*) FILTER (alert_type = 'low_alert') AS low_alerts,
    count(*) FILTER (alert_type = 'high_alert') AS high_alerts,
    count(*) FILTER (alert_type = 'critical_alert') AS critical_alerts
FROM (
    SELECT patient_id, heart_rate, alert_type, false AS is_live FROM readings
    UNION ALL
    SELECT patient_id, heart_rate, alert_type, true
    FROM folder_records
    WHERE is_visible AND file_name NOT IN (SELECT file_name FROM readings)
)
GROUP BY patient_id
