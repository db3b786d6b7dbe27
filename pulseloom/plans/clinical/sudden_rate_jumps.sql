SELECT
    patient_id,
    device_id,
    event_time,
    heart_rate,
    lag(heart_rate) OVER in_order AS previous_rate,
    heart_rate - previous_rate AS rate_change,
    coalesce(
        lead(event_time) OVER in_order <= event_time + INTERVAL 60 SECOND
            AND abs(lead(heart_rate) OVER in_order - previous_rate) <= 10,
        false
    ) AS is_spike
FROM (
    SELECT patient_id, device_id, event_time, max(heart_rate) AS heart_rate
    FROM valid_readings
    GROUP BY ALL
)
WINDOW in_order AS (PARTITION BY patient_id, device_id ORDER BY event_time)
QUALIFY abs(rate_change) >= 30 AND lag(event_time) OVER in_order >= event_time - INTERVAL 60 SECOND
