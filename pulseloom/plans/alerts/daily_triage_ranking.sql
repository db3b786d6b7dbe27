SELECT
    event_day,
    CAST(row_number() OVER urgency AS INTEGER) AS triage_rank,
    patient_id,
    critical_alerts,
    low_alerts,
    high_alerts
FROM (
    SELECT
        event_day,
        patient_id,
        count(*) FILTER (alert_type = 'critical_alert') AS critical_alerts,
        count(*) FILTER (alert_type = 'low_alert') AS low_alerts,
        count(*) FILTER (alert_type = 'high_alert') AS high_alerts
    FROM (
        SELECT DISTINCT patient_id, device_id, event_time, event_day, alert_type FROM valid_readings
    )
    GROUP BY event_day, patient_id
)
WHERE critical_alerts + low_alerts > 0
WINDOW urgency AS (
    PARTITION BY event_day
    ORDER BY critical_alerts DESC, low_alerts DESC, high_alerts DESC, patient_id
)
QUALIFY triage_rank <= 20
