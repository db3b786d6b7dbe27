WITH points AS (
    SELECT
        patient_id,
        event_day,
        event_time,
        arg_min(
            alert_type,
            list_position(['critical_alert', 'low_alert', 'high_alert', 'normal'], alert_type)
        ) AS state
    FROM valid_readings
    GROUP BY ALL
),
lasting AS (
    SELECT
        *,
        lead(event_time, 1, event_time) OVER (PARTITION BY patient_id ORDER BY event_time)
            AS next_time,
        least(epoch_us(next_time) - epoch_us(event_time), 60000000) AS micros
    FROM points
)
SELECT
    patient_id,
    event_day,
    sum(if(state = 'normal', micros, 0)) / 1e6 AS normal_seconds,
    sum(if(state = 'low_alert', micros, 0)) / 1e6 AS low_seconds,
    sum(if(state = 'high_alert', micros, 0)) / 1e6 AS high_seconds,
    sum(if(state = 'critical_alert', micros, 0)) / 1e6 AS critical_seconds,
    sum(micros) / 1e6 AS covered_seconds
FROM lasting
GROUP BY patient_id, event_day
