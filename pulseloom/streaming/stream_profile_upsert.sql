SELECT
    window_start,
    window_end,
    patient_id,
    avg(heart_rate) AS average_heart_rate,
    stddev_samp(heart_rate) AS sdhr,
    count(patient_id) AS total_readings,
    count(*) FILTER (alert_type IN ('low_alert', 'high_alert', 'critical_alert')) AS total_alerts,
    CASE
        WHEN total_alerts = 0 THEN 'STABLE'
        WHEN 2 * count(*) FILTER (alert_type IN ('low_alert', 'critical_alert')) > total_alerts
            THEN 'ARRHYTHMIA SUSPECTED'
        ELSE 'PHYSIOLOGICAL EXERTION'
    END AS clinical_profile
FROM delivered_readings
WHERE was_open
GROUP BY window_start, window_end, patient_id
