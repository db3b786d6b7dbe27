SELECT DISTINCT
    patient_id,
    event_time,
    max(heart_rate) FILTER (alert_type = 'critical_alert')
        OVER (PARTITION BY patient_id, event_time) AS alert_rate,
    count(*) OVER earlier AS readings_before,
    avg(heart_rate) OVER earlier AS mean_before,
    count(*) FILTER (alert_type = 'critical_alert') OVER earlier AS critical_before,
    count(*) OVER later AS readings_after,
    avg(heart_rate) OVER later AS mean_after
FROM valid_readings
WINDOW
    earlier AS (
        PARTITION BY patient_id ORDER BY epoch_us(event_time)
        RANGE BETWEEN 300000000 PRECEDING AND 1 PRECEDING
    ),
    later AS (
        PARTITION BY patient_id ORDER BY epoch_us(event_time)
        RANGE BETWEEN 1 FOLLOWING AND 300000000 FOLLOWING
    )
QUALIFY alert_type = 'critical_alert'
