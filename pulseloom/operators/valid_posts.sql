-- Valid posts with their status under the current rules and the label that is stored for them.
SELECT
    *,
    CASE
        WHEN heart_rate < 50 THEN 'low_alert'
        WHEN heart_rate < 110 THEN 'normal'
        WHEN activity = 'rest' THEN 'critical_alert'
        ELSE 'high_alert'
    END AS alert_status,
    coalesce(own_alert_type, alert_status) AS alert_type
FROM checked_posts
WHERE reasons = ''
