WITH points AS (
    SELECT device_id, event_time, min(patient_id) AS patient_id
    FROM timed_readings
    WHERE patient_id IS NOT NULL AND device_id IS NOT NULL
    GROUP BY ALL
),
stepped AS (
    SELECT
        *, patient_id <> lag(patient_id) OVER (PARTITION BY device_id ORDER BY event_time) AS opens
    FROM points
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY device_id ORDER BY event_time) AS run_no
    FROM stepped
)
SELECT
    device_id,
    min(event_time) AS valid_from,
    lead(min(event_time)) OVER (PARTITION BY device_id ORDER BY run_no) AS valid_to,
    patient_id,
    count(*) AS point_count
FROM numbered
GROUP BY device_id, run_no, patient_id
