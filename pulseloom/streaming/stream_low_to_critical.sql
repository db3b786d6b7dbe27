WITH criticals AS (
    SELECT patient_id, event_time AS critical_time, max(heart_rate) AS critical_rate
    FROM valid_readings
    WHERE alert_type = 'critical_alert'
    GROUP BY ALL
),
lows AS (
    SELECT patient_id, event_time AS low_time, min(heart_rate) AS low_rate
    FROM valid_readings
    WHERE alert_type = 'low_alert'
    GROUP BY ALL
)
SELECT criticals.*, low_time, low_rate
FROM criticals
ASOF JOIN lows ON criticals.patient_id = lows.patient_id AND critical_time > low_time
WHERE critical_time <= low_time + INTERVAL 5 MINUTE
