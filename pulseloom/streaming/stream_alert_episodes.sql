WITH stepped AS (
    SELECT *, event_time > lag(event_time) OVER in_order + INTERVAL 60 SECOND AS opens
    FROM valid_readings
    WHERE alert_type <> 'normal'
    WINDOW in_order AS (PARTITION BY patient_id, alert_type ORDER BY event_time)
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER in_order AS episode_no
    FROM stepped
    WINDOW in_order AS (PARTITION BY patient_id, alert_type ORDER BY event_time)
)
SELECT
    patient_id,
    alert_type,
    min(event_time) AS episode_start,
    max(event_time) AS episode_end,
    count(*) AS alert_count,
    min(heart_rate) AS min_heart_rate,
    max(heart_rate) AS max_heart_rate,
    episode_end >= episode_start + INTERVAL 60 SECOND AS is_sustained
FROM numbered
GROUP BY patient_id, alert_type, episode_no
