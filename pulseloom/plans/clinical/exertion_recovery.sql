WITH points AS (
    SELECT
        patient_id,
        device_id,
        event_time,
        max(heart_rate) AS heart_rate,
        bool_or(activity = 'running') AS is_running
    FROM valid_readings
    GROUP BY ALL
),
counted AS (
    SELECT
        *,
        count(*) FILTER (is_running) OVER in_order AS running_so_far,
        is_running
            AND NOT lead(is_running) OVER in_order
            AND lead(event_time) OVER in_order <= event_time + INTERVAL 60 SECOND AS is_stop
    FROM points
    WINDOW in_order AS (PARTITION BY patient_id, device_id ORDER BY event_time)
)
SELECT
    stop.patient_id,
    stop.device_id,
    stop.event_time AS stop_time,
    stop.heart_rate AS stop_rate,
    CASE
        WHEN later.event_time <= stop.event_time + INTERVAL 90 SECOND
            AND later.running_so_far = stop.running_so_far
        THEN later.heart_rate
    END AS recovery_rate,
    stop_rate - recovery_rate AS rate_drop
FROM (SELECT * FROM counted WHERE is_stop) AS stop
ASOF LEFT JOIN counted AS later
    ON later.patient_id = stop.patient_id
    AND later.device_id = stop.device_id
    AND stop.event_time + INTERVAL 60 SECOND <= later.event_time
