SELECT
    patient_id,
    device_id,
    event_time,
    heart_rate,
    activity,
    alert_type,
    landed_at,
    count(*) OVER same_instant AS copies,
    count(DISTINCT (heart_rate, activity, alert_type)) OVER same_instant > 1 AS has_conflict
FROM valid_readings
WINDOW same_instant AS (PARTITION BY patient_id, device_id, event_time)
QUALIFY 1 = row_number() OVER (
    same_instant ORDER BY landed_at DESC, heart_rate DESC, activity, alert_type
)
