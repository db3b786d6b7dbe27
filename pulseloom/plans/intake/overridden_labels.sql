SELECT
    device_id,
    alert_status,
    alert_type,
    count(*) AS post_count,
    min(event_time) AS first_event,
    max(event_time) AS last_event,
    alert_type = 'normal' AS hides_alert
FROM valid_posts
WHERE alert_type <> alert_status
GROUP BY device_id, alert_status, alert_type
