SELECT * EXCLUDE (sdhr, total_alerts, resting_alerts, rest_alert_ratio, clinical_profile)
FROM archive_windows
WHERE window_end <= (SELECT max(event_time) FROM timed_readings) - INTERVAL 10 MINUTE
