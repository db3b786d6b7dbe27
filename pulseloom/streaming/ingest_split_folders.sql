SELECT
    CASE WHEN heart_rate BETWEEN 50 AND 110 THEN 'normal' ELSE 'alerts' END AS route,
    patient_id,
    device_id,
    timestamp_text,
    heart_rate,
    activity,
    CASE WHEN heart_rate = 110 THEN 'normal' ELSE alert_status END AS alert_status
FROM valid_posts
