SELECT
    window_start,
    patient_id,
    count(*) FILTER (was_open) AS live_readings,
    count(*) AS replay_readings,
    count(*) FILTER (was_open AND is_alert) AS live_alerts,
    count(*) FILTER (is_alert) AS replay_alerts,
    CASE
        WHEN live_readings = 0 THEN NULL
        WHEN live_alerts = 0 THEN 'STABLE'
        WHEN 2 * count(*) FILTER (was_open AND is_resting) > live_alerts THEN 'ARRHYTHMIA SUSPECTED'
        ELSE 'PHYSIOLOGICAL EXERTION'
    END AS live_profile,
    CASE
        WHEN replay_alerts = 0 THEN 'STABLE'
        WHEN 2 * count(*) FILTER (is_resting) > replay_alerts THEN 'ARRHYTHMIA SUSPECTED'
        ELSE 'PHYSIOLOGICAL EXERTION'
    END AS replay_profile
FROM (
    SELECT
        *,
        alert_type IN ('low_alert', 'high_alert', 'critical_alert') AS is_alert,
        alert_type IN ('low_alert', 'critical_alert') AS is_resting
    FROM delivered_readings
    WHERE patient_id IS NOT NULL
)
GROUP BY window_start, patient_id
HAVING live_readings < replay_readings
