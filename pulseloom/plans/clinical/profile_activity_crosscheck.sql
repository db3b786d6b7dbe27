SELECT
    patient_id,
    event_day,
    count(*) AS total_alerts,
    count(*) FILTER (alert_type IN ('low_alert', 'critical_alert')) AS resting_by_type,
    count(*) FILTER (activity IN ('rest', 'sleeping')) AS resting_by_activity,
    if(2 * resting_by_type > total_alerts, 'ARRHYTHMIA SUSPECTED', 'PHYSIOLOGICAL EXERTION')
        AS profile_by_type,
    if(2 * resting_by_activity > total_alerts, 'ARRHYTHMIA SUSPECTED', 'PHYSIOLOGICAL EXERTION')
        AS profile_by_activity,
    profile_by_type <> profile_by_activity AS profiles_differ
FROM valid_readings
WHERE alert_type <> 'normal'
GROUP BY patient_id, event_day
