WITH recent AS (
    SELECT
        *,
        max(event_time) OVER (PARTITION BY patient_id) AS last_event,
        time_bucket(INTERVAL 10 SECOND, last_event) + INTERVAL 10 SECOND AS window_end
    FROM valid_readings
    QUALIFY event_time >= window_end - INTERVAL 5 MINUTE
)
SELECT
    patient_id,
    base_rate,
    last_event,
    window_end,
    count(heart_rate) AS total_readings,
    count(*) FILTER (alert_type <> 'normal') AS total_alerts,
    avg(heart_rate) AS average_heart_rate,
    stddev_samp(heart_rate) AS sdhr,
    CASE
        WHEN total_readings = 0 THEN NULL
        WHEN total_alerts = 0 THEN 'STABLE'
        WHEN 2 * count(*) FILTER (alert_type IN ('low_alert', 'critical_alert')) > total_alerts
            THEN 'ARRHYTHMIA SUSPECTED'
        ELSE 'PHYSIOLOGICAL EXERTION'
    END AS clinical_profile
FROM patients
LEFT JOIN recent USING (patient_id)
GROUP BY patient_id, base_rate, last_event, window_end
