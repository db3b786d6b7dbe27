SELECT
    patient_id,
    count(*) AS total_readings,
    avg(heart_rate) AS average_heart_rate,
    min(heart_rate) AS min_heart_rate,
    max(heart_rate) AS max_heart_rate,
    stddev_samp(heart_rate) AS sdhr,
    count(*) FILTER (alert_type = 'low_alert') AS low_alerts,
    count(*) FILTER (alert_type = 'high_alert') AS high_alerts,
    count(*) FILTER (alert_type = 'critical_alert') AS critical_alerts,
    count(*) FILTER (alert_type <> 'normal') AS total_alerts,
    coalesce((low_alerts + critical_alerts) / nullif(total_alerts, 0), 0) AS rest_alert_ratio,
    CASE
        WHEN total_alerts = 0 THEN 'STABLE'
        WHEN 2 * count(*) FILTER (alert_type IN ('low_alert', 'critical_alert')) > total_alerts
            THEN 'ARRHYTHMIA SUSPECTED'
        ELSE 'PHYSIOLOGICAL EXERTION'
    END AS clinical_profile
FROM valid_readings
GROUP BY patient_id
