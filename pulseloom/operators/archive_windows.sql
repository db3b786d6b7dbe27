-- Every metric per patient and window of the archive, with nothing dropped as late.
SELECT
    window_start,
    window_end,
    patient_id,
    avg(heart_rate) AS average_heart_rate,
    min(heart_rate) AS min_heart_rate,
    max(heart_rate) AS max_heart_rate,
    count(patient_id) AS total_readings,
    count(*) FILTER (alert_type = 'low_alert') AS low_alerts,
    count(*) FILTER (alert_type = 'high_alert') AS high_alerts,
    count(*) FILTER (alert_type = 'critical_alert') AS critical_alerts,
    stddev_samp(heart_rate) AS sdhr,
    low_alerts + high_alerts + critical_alerts AS total_alerts,
    low_alerts + critical_alerts AS resting_alerts,
    coalesce(resting_alerts / nullif(total_alerts, 0), 0) AS rest_alert_ratio,
    CASE
        WHEN total_alerts = 0 THEN 'STABLE'
        WHEN 2 * count(*) FILTER (alert_type IN ('low_alert', 'critical_alert')) > total_alerts
            THEN 'ARRHYTHMIA SUSPECTED'
        ELSE 'PHYSIOLOGICAL EXERTION'
    END AS clinical_profile
FROM windowed_readings
GROUP BY window_start, window_end, patient_id
