WITH RECURSIVE candidates AS MATERIALIZED (
    -- Each alert time with what a notification at that time would cover.
    SELECT DISTINCT
        patient_id,
        alert_type,
        event_time AS notified_at,
        count(*) OVER pause AS alert_count,
        min(heart_rate) OVER pause AS min_heart_rate,
        max(heart_rate) OVER pause AS max_heart_rate,
        rank() OVER (PARTITION BY patient_id, alert_type ORDER BY event_time) AS place
    FROM valid_readings
    WHERE alert_type <> 'normal'
    WINDOW pause AS (
        PARTITION BY patient_id, alert_type ORDER BY epoch_us(event_time)
        RANGE BETWEEN CURRENT ROW AND 299999999 FOLLOWING
    )
),
sent AS (
    SELECT * FROM candidates WHERE place = 1
    UNION ALL
    SELECT candidates.*
    FROM sent
    JOIN candidates
        ON candidates.patient_id = sent.patient_id
        AND candidates.alert_type = sent.alert_type
        AND candidates.place = sent.place + sent.alert_count
)
SELECT * EXCLUDE (place) FROM sent
