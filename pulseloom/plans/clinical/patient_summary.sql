SELECT
    patient_id,
    avg(heart_rate) AS average_heart_rate,
    min(heart_rate) AS min_heart_rate,
    max(heart_rate) AS max_heart_rate,
    count(patient_id) AS total_readings,
    count(*) FILTER (alert_type = 'low_alert') AS low_alerts,
    count(*) FILTER (alert_type = 'high_alert') AS high_alerts,
    count(*) FILTER (alert_type = 'critical_alert') AS critical_alerts
FROM readings
GROUP BY patient_id
