-- The displayed profile per patient and window of the visible files.
SELECT
    strftime(windowed.window_start, '%Y-%m-%d %H:%M:%S') AS window_start,
    strftime(windowed.window_start + INTERVAL 5 MINUTE, '%Y-%m-%d %H:%M:%S') AS window_end,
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
FROM (
    SELECT
        *,
        time_bucket(INTERVAL 10 SECOND, event_time) - to_seconds(unnest(range(0, 300, 10)))
            AS window_start
    FROM folder_records
    WHERE is_visible AND event_time IS NOT NULL
) AS windowed
GROUP BY windowed.window_start, patient_id
