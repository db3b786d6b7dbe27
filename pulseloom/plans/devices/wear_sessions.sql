WITH stepped AS (
    SELECT *, (epoch_us(event_time) - epoch_us(lag(event_time) OVER in_order)) / 1e6 AS gap
    FROM (SELECT DISTINCT patient_id, device_id, event_time FROM timed_readings)
    WHERE patient_id IS NOT NULL AND device_id IS NOT NULL
    WINDOW in_order AS (PARTITION BY patient_id, device_id ORDER BY event_time)
),
numbered AS (
    SELECT *, count(*) FILTER (gap > 300) OVER in_order AS session_no
    FROM stepped
    WINDOW in_order AS (PARTITION BY patient_id, device_id ORDER BY event_time)
)
SELECT
    patient_id,
    device_id,
    min(event_time) AS session_start,
    max(event_time) AS session_end,
    count(*) AS sample_count,
    max(gap) FILTER (gap <= 300) AS longest_gap_seconds,
    max(gap) FILTER (gap > 300) AS seconds_since_previous
FROM numbered
GROUP BY patient_id, device_id, session_no
