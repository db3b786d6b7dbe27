SELECT
    post_id,
    patient_id,
    event_time,
    heart_rate,
    activity,
    alert_status,
    CASE WHEN alert_status = 'normal' THEN 'normal' ELSE 'alerts' END AS route
FROM valid_posts
